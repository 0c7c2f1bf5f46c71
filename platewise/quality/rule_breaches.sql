-- Every value of every row version, tested against the rules of its column.
-- uses: business_rows
WITH cells AS (
    SELECT table_name, row_id, version, column_name, content ->> column_name AS text
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM business_rows)
), listed (table_name, column_name, allowed) AS (
    VALUES ('restaurants', 'type', ['cloud_kitchen', 'restaurant', 'hybrid']),
           ('restaurants', 'status', ['active', 'inactive', 'maintenance']),
           ('food_orders', 'status',
            ['pending', 'confirmed', 'preparing', 'ready', 'in_delivery', 'delivered', 'cancelled']),
           ('food_orders', 'payment_status', ['pending', 'completed', 'failed', 'refunded']),
           ('order_items', 'status', ['pending', 'preparing', 'completed', 'cancelled']),
           ('deliveries', 'status', ['assigned', 'picked_up', 'in_progress', 'delivered', 'failed'])
), tested AS (
    SELECT table_name, row_id, version, column_name, unnest([
        if(text IS NULL AND (table_name, column_name) <> ('restaurants', 'status') AND column_name IN (
            'id', 'restaurant_id', 'customer_id', 'order_id', 'menu_item_id', 'name', 'category', 'status',
            'location', 'type', 'opening_date', 'cuisine_type', 'operating_hours', 'contact_info', 'capacity',
            'equipment', 'area_sqft', 'price', 'cost', 'preparation_time', 'quantity', 'unit', 'reorder_level',
            'unit_cost', 'email', 'order_time', 'total_amount', 'payment_status', 'unit_price', 'delivery_address',
            'role', 'hire_date', 'rating', 'review_date', 'amount', 'expense_date'), 'required', NULL),
        if(length(text) > CASE
            WHEN column_name IN ('status', 'payment_status', 'phone', 'unit') THEN 20
            WHEN column_name IN ('type', 'cuisine_type', 'category', 'payment_method', 'role') THEN 50
            WHEN column_name = 'name' THEN 100
            WHEN column_name = 'email' THEN 255 END, 'length', NULL),
        if(column_name IN ('operating_hours', 'contact_info', 'equipment', 'supplier_info', 'address', 'preferences',
                           'delivery_address', 'schedule') AND NOT json_valid(text), 'json', NULL),
        if(CASE WHEN column_name IN ('price', 'cost') THEN try_cast(text AS DOUBLE) < 0
                WHEN column_name IN ('rating', 'safety_rating') THEN try_cast(text AS INT) NOT BETWEEN 1 AND 5
                WHEN column_name = 'capacity' OR (table_name, column_name) = ('order_items', 'quantity')
                    THEN try_cast(text AS INT) <= 0
                ELSE NOT list_contains(allowed, text) END, 'value', NULL)
    ]) AS rule
    FROM cells LEFT JOIN listed USING (table_name, column_name)
)
SELECT * FROM tested WHERE rule IS NOT NULL
