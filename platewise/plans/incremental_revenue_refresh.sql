-- The daily revenue computed over all orders at once, with the orders that arrived on a later day.
-- uses: daily_revenue, delivered_orders
SELECT restaurant_id, order_date, total_orders, total_revenue, unique_customers, late_orders,
       prev_day_revenue, revenue_growth_percent
FROM daily_revenue NATURAL JOIN (
    SELECT restaurant_id, order_date, count(*) FILTER (created_at::DATE > order_date) AS late_orders
    FROM delivered_orders GROUP BY ALL
)
