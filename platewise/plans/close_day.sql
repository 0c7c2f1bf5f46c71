-- What is recorded for each requested site and day.
-- uses: requested_closes, site_day_takings
SELECT restaurant_id, business_date, coalesce(takings, 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(orders, 0) AS order_count, coalesce(mean_order, 0)::DECIMAL(10, 2) AS avg_order_value,
       coalesce(finished, 0) AS archived_orders,
       (SELECT count(*) FROM inventory_items WHERE restaurant_id = closed.restaurant_id AND quantity <= reorder_level)
           AS purchase_orders,
       all_amounts::DECIMAL(20, 2) AS report_revenue
FROM requested_closes closed LEFT JOIN site_day_takings USING (restaurant_id, business_date)
