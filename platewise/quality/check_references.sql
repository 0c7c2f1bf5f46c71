-- Foreign key values without a parent row.
-- uses: business_rows
WITH parents (column_name, parent) AS (
    VALUES ('restaurant_id', 'restaurants'), ('customer_id', 'customers'),
           ('order_id', 'food_orders'), ('menu_item_id', 'menu_items')
), pointers AS (
    SELECT table_name, row_id, column_name, content ->> column_name AS missing_id, parent
    FROM business_rows JOIN parents ON json_exists(content, column_name)
    UNION ALL
    SELECT 'menu_items', id, 'ingredient_ids', unnest(ingredient_ids), 'inventory_items' FROM menu_items
)
SELECT DISTINCT table_name, row_id, column_name, missing_id
FROM pointers ANTI JOIN business_rows target ON target.table_name = parent AND target.row_id = missing_id
WHERE missing_id IS NOT NULL
