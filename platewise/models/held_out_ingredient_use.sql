-- The use that the ingredient forecast is judged against, and that of the week before.
-- uses: ingredient_draws
SELECT id AS inventory_item_id, restaurant_id,
       sum(if(order_date BETWEEN '2024-04-23' AND '2024-04-29', draw.quantity, 0))::BIGINT AS actual_units,
       sum(if(order_date BETWEEN '2024-04-16' AND '2024-04-22', draw.quantity, 0))::BIGINT AS baseline_units
FROM inventory_items LEFT JOIN ingredient_draws draw ON inventory_item_id = id
GROUP BY 1, 2
