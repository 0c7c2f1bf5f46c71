-- The revenue that the sales forecast is judged against, and that of the last week before it.
-- uses: delivered_orders
WITH takings AS (
    SELECT restaurant_id, order_date, sum(total_amount) AS revenue FROM delivered_orders GROUP BY ALL
), days AS (
    SELECT restaurant_id, unnest(range(14))::INT AS ahead
    FROM (SELECT DISTINCT restaurant_id FROM takings WHERE order_date < DATE '2024-04-16')
)
SELECT days.restaurant_id, DATE '2024-04-16' + ahead AS forecast_date,
       coalesce(later.revenue, 0)::DECIMAL(20, 2) AS actual_revenue,
       coalesce(earlier.revenue, 0)::DECIMAL(20, 2) AS baseline_revenue
FROM days
LEFT JOIN takings later ON later.restaurant_id = days.restaurant_id AND later.order_date = DATE '2024-04-16' + ahead
LEFT JOIN takings earlier
    ON earlier.restaurant_id = days.restaurant_id AND earlier.order_date = DATE '2024-04-09' + ahead % 7
