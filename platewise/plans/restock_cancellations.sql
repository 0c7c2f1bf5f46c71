-- The stock after all accepted cancellations.
-- uses: status_steps, worked_lines, recipes
WITH given_back AS (
    SELECT inventory_item_id AS id, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
           max(requested_at) AS last_at
    FROM status_steps JOIN worked_lines USING (order_id) JOIN recipes USING (menu_item_id, restaurant_id)
    WHERE is_accepted AND new_status = 'cancelled'
    GROUP BY 1
)
SELECT id AS inventory_item_id, restaurant_id, coalesce(orders, 0) AS cancelled_orders,
       coalesce(units, 0)::BIGINT AS returned, (quantity + returned)::DECIMAL(20, 2) AS quantity,
       coalesce(last_at, updated_at) AS updated_at
FROM inventory_items LEFT JOIN given_back USING (id)
