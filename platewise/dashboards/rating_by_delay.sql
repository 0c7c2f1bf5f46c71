-- Ratings by how late the order first arrived.
-- uses: counted_reviews
WITH arrivals AS (
    SELECT order_id, (epoch_us(actual_delivery_time) - epoch_us(estimated_delivery_time)) / 6e7 AS late_by
    FROM deliveries WHERE status = 'delivered' AND late_by IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY actual_delivery_time, id) = 1
)
SELECT restaurant_id,
       CASE WHEN late_by <= 0 THEN 'on_time' WHEN late_by <= 10 THEN 'up_to_10' WHEN late_by <= 30 THEN 'up_to_30'
            WHEN late_by > 30 THEN 'over_30' ELSE 'no_delivery' END AS delay_band,
       count(*) AS review_count, avg(rating) AS avg_rating, 100 * avg((rating >= 4)::INT) AS satisfaction_rate,
       count(*) FILTER (rating <= 2) AS negative_reviews
FROM counted_reviews LEFT JOIN arrivals USING (order_id)
WHERE restaurant_id IS NOT NULL
GROUP BY ALL
