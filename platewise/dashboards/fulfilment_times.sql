-- Minutes from order to kitchen completion and to the door, per site and month.
-- uses: delivered_orders
WITH ends AS (
    SELECT order_id, 'kitchen' AS stage, max(updated_at) AS ended_at
    FROM order_items WHERE status = 'completed' GROUP BY order_id
    UNION ALL
    SELECT order_id, 'door', min(actual_delivery_time) FROM deliveries WHERE status = 'delivered' GROUP BY order_id
), durations AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(order_time)) / 6e7 AS minutes
    FROM ends JOIN delivered_orders ON id = order_id
)
SELECT restaurant_id, month, stage, count(*) AS order_count, avg(minutes) AS avg_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM durations WHERE minutes >= 0
GROUP BY ALL
