-- Orders whose total is not the sum of their lines.
SELECT head.id AS order_id, restaurant_id, head.status, total_amount, count(line.id) AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(30, 2) AS lines_total,
       (total_amount - lines_total)::DECIMAL(30, 2) AS difference
FROM food_orders head LEFT JOIN order_items line ON line.order_id = head.id
GROUP BY 1, 2, 3, 4
HAVING difference <> 0
