-- Each order that repeats an earlier one under a new id.
SELECT id AS order_id, restaurant_id, customer_id, order_time, status, payment_status, total_amount,
       min(id) OVER alike AS original_order_id, arg_min(total_amount, id) OVER alike AS original_amount,
       count(*) OVER alike AS times_sent
FROM food_orders
WINDOW alike AS (PARTITION BY restaurant_id, customer_id, order_time)
QUALIFY order_id > original_order_id
