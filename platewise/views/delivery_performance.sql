-- Completed trips per driver, site name and day of pickup.
WITH trips AS (
    SELECT order_id, driver_id, pickup_time::DATE AS delivery_date,
           epoch_us(actual_delivery_time) - epoch_us(pickup_time) AS on_the_road,
           epoch_us(actual_delivery_time) - epoch_us(estimated_delivery_time) AS late_by
    FROM deliveries WHERE status = 'delivered'
)
SELECT driver_id, site.name AS restaurant_name, delivery_date, count(*) AS total_deliveries,
       avg(on_the_road) / 6e7 AS avg_delivery_time, avg(late_by) / 6e7 AS avg_delivery_delay,
       100 * count(*) FILTER (late_by <= 0) / count(*) AS on_time_delivery_rate
FROM trips JOIN food_orders head ON head.id = order_id JOIN restaurants site ON site.id = restaurant_id
GROUP BY ALL
