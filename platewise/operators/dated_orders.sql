-- Every order with the day and the month in which it was placed.
SELECT *, order_time::DATE AS order_date, date_trunc('month', order_time)::DATE AS month
FROM food_orders
