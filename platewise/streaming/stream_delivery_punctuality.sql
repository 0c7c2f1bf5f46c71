-- Finished deliveries per site and day of their order.
-- uses: dated_orders
SELECT restaurant_id, order_date, count(*) FILTER (trip.status = 'delivered') AS delivered_count,
       count(*) FILTER (trip.status = 'failed') AS failed_count,
       count(*) FILTER (trip.status = 'delivered' AND actual_delivery_time <= estimated_delivery_time) AS on_time_count,
       avg(epoch_us(actual_delivery_time) - epoch_us(order_time)) FILTER (trip.status = 'delivered') / 6e7
           AS avg_minutes_to_door
FROM deliveries trip JOIN dated_orders head ON head.id = order_id
WHERE trip.status IN ('delivered', 'failed')
GROUP BY ALL
