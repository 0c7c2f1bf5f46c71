-- The takings of each requested site and day.
-- uses: site_day_takings
SELECT restaurant_id, business_date, coalesce(takings, 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(orders, 0) AS order_count, coalesce(mean_order, 0)::DECIMAL(10, 2) AS avg_order_value
FROM (SELECT DISTINCT restaurant_id, start_date AS business_date FROM requests WHERE kind = 'revenue')
LEFT JOIN site_day_takings USING (restaurant_id, business_date)
WHERE restaurant_id IS NOT NULL AND business_date IS NOT NULL
