-- Orders of every status in each requested period.
-- uses: requested_periods, dated_orders
SELECT site AS restaurant_id, start_date, end_date, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       count(id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       total_revenue / total_orders AS avg_order_value
FROM requested_periods
LEFT JOIN dated_orders ON restaurant_id = site AND order_date BETWEEN start_date AND end_date
GROUP BY 1, 2, 3
