-- The orders that the demand forecast is judged against, and those of a week before.
WITH demand AS (
    SELECT restaurant_id, date_trunc('hour', order_time) AS hour_start, count(*) AS orders FROM food_orders GROUP BY ALL
), hours AS (
    SELECT restaurant_id, TIMESTAMPTZ '2024-04-23' + to_hours(unnest(range(168))) AS hour_start
    FROM (SELECT DISTINCT restaurant_id FROM food_orders WHERE order_time < TIMESTAMPTZ '2024-04-23')
)
SELECT restaurant_id, hour_start, coalesce(later.orders, 0) AS actual_orders,
       coalesce(earlier.orders, 0) AS baseline_orders
FROM hours LEFT JOIN demand later USING (restaurant_id, hour_start)
LEFT JOIN (SELECT * REPLACE (hour_start + INTERVAL 7 DAY AS hour_start) FROM demand) earlier
    USING (restaurant_id, hour_start)
