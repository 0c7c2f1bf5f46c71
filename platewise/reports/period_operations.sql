-- Kitchen speed and punctuality in each requested period, over each pairing of a line and a delivery.
-- uses: requested_periods, worked_lines
WITH trips AS (
    SELECT order_id, id AS trip,
           if(status = 'delivered' AND actual_delivery_time <= estimated_delivery_time, id, NULL) AS punctual_trip
    FROM deliveries
)
SELECT site AS restaurant_id, start_date, end_date, avg(minutes) AS avg_preparation_time,
       100 * count(DISTINCT punctual_trip) / nullif(count(DISTINCT trip), 0) AS on_time_delivery_rate
FROM requested_periods
LEFT JOIN worked_lines ON restaurant_id = site AND order_date BETWEEN start_date AND end_date
LEFT JOIN trips USING (order_id)
GROUP BY 1, 2, 3
