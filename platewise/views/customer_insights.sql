-- Spend, recency and segment of each known customer who has bought.
-- uses: delivered_orders
SELECT customer_id, any_value(name) AS customer_name, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(20, 2) AS total_spent, total_spent / total_orders AS avg_order_value,
       max(order_time) AS last_order_date, min(order_time) AS first_order_date,
       (epoch_us(TIMESTAMPTZ '2024-04-30 03:00:00+00') - epoch_us(last_order_date)) / 864e8 AS days_since_last_order,
       if(total_spent > 1000, 'VIP', if(total_spent > 500, 'Regular', 'New')) AS customer_segment
FROM delivered_orders JOIN customers account ON account.id = customer_id
GROUP BY customer_id
