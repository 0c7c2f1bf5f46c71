-- Use and cost per stock item and week.
-- uses: ingredient_draws
SELECT inventory_item_id, date_trunc('week', order_date)::DATE AS week_start, restaurant_id, name AS item_name,
       sum(draw.quantity)::BIGINT AS units_used, count(DISTINCT order_id) AS order_count,
       sum(draw.quantity * unit_cost)::DECIMAL(30, 2) AS usage_cost
FROM ingredient_draws draw JOIN inventory_items ON id = inventory_item_id
GROUP BY ALL
