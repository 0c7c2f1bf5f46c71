-- Sales per site and hour.
SELECT restaurant_id, date_trunc('hour', order_time) AS hour_start, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, count(*) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       sum(if(status = 'delivered', total_amount, 0))::DECIMAL(20, 2) AS delivered_revenue
FROM food_orders
GROUP BY ALL
