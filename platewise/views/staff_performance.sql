-- Each employee credited with the daily work of their site.
-- uses: site_workload
SELECT id AS staff_id, name AS staff_name, role, restaurant_name, order_date AS work_date,
       orders AS orders_handled, minutes AS avg_order_processing_time,
       avg(minutes) OVER (PARTITION BY id ORDER BY order_date ROWS 6 PRECEDING) AS rolling_7day_avg_processing_time
FROM staff JOIN site_workload USING (restaurant_id)
