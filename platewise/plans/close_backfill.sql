-- The summary of every day of trade at every active site.
-- uses: site_day_takings
WITH closed AS (
    SELECT id AS restaurant_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-04-29', INTERVAL 1 DAY))::DATE AS business_date
    FROM restaurants WHERE status = 'active'
)
SELECT restaurant_id, business_date, coalesce(takings, 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(orders, 0) AS order_count, coalesce(mean_order, 0)::DECIMAL(10, 2) AS avg_order_value,
       coalesce(finished, 0) AS archived_orders
FROM closed LEFT JOIN site_day_takings USING (restaurant_id, business_date)
