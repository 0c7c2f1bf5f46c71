-- Demand per site name, day and hour, taken line by line.
-- uses: worked_lines
WITH lines AS (SELECT *, id = min(id) OVER (PARTITION BY order_id) AS is_first FROM worked_lines)
SELECT site.name AS restaurant_name, order_date, hour(order_time)::INT AS hour_of_day,
       count(*) FILTER (is_first) AS total_orders,
       (sum(total_amount) FILTER (is_first))::DECIMAL(20, 2) AS total_revenue,
       sum(total_amount)::DECIMAL(30, 2) AS line_weighted_revenue,
       count(DISTINCT customer_id) AS unique_customers, avg(minutes) AS avg_preparation_time
FROM lines JOIN food_orders head ON head.id = order_id JOIN restaurants site ON site.id = head.restaurant_id
GROUP BY ALL
