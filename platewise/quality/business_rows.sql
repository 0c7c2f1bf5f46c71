-- Every row of every business table as a JSON object.
-- uses: listed_kitchens
SELECT 'restaurants' AS table_name, id::VARCHAR AS row_id, updated_at AS version, to_json(t) AS content
FROM restaurants t
UNION ALL SELECT 'kitchens', id, updated_at, to_json(t) FROM listed_kitchens t
UNION ALL SELECT 'menu_items', id, updated_at, to_json(t) FROM menu_items t
UNION ALL SELECT 'inventory_items', id, updated_at, to_json(t) FROM inventory_items t
UNION ALL SELECT 'customers', id, updated_at, to_json(t) FROM customers t
UNION ALL SELECT 'food_orders', id, updated_at, to_json(t) FROM food_orders t
UNION ALL SELECT 'order_items', id, updated_at, to_json(t) FROM order_items t
UNION ALL SELECT 'deliveries', id, updated_at, to_json(t) FROM deliveries t
UNION ALL SELECT 'staff', id, updated_at, to_json(t) FROM staff t
UNION ALL SELECT 'reviews', id, updated_at, to_json(t) FROM reviews t
UNION ALL SELECT 'expenses', id, updated_at, to_json(t) FROM expenses t
