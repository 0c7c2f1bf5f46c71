-- How many rows of each extract are superseded, quarantined and loaded.
-- uses: rule_breaches, latest_reviews
WITH faulty AS (
    SELECT table_name, row_id, version FROM rule_breaches
), sites AS (
    SELECT id FROM restaurants ANTI JOIN faulty ON table_name = 'restaurants' AND row_id = id::VARCHAR
), accounts AS (
    SELECT id FROM (FROM customers QUALIFY id = min(id) OVER (PARTITION BY email))
    ANTI JOIN faulty ON table_name = 'customers' AND row_id = id::VARCHAR
), dishes AS (
    SELECT id FROM menu_items ANTI JOIN faulty ON table_name = 'menu_items' AND row_id = id
    WHERE restaurant_id IN (FROM sites)
), heads AS (
    SELECT id FROM food_orders ANTI JOIN faulty ON table_name = 'food_orders' AND row_id = id::VARCHAR
    WHERE restaurant_id IN (FROM sites) AND customer_id IN (FROM accounts)
), received (table_name, row_id, version, has_sound_keys) AS (
    SELECT 'restaurants', id::VARCHAR, updated_at, true FROM restaurants
    UNION ALL SELECT 'customers', id, updated_at, id IN (FROM accounts) FROM customers
    UNION ALL SELECT 'menu_items', id, updated_at, id IN (FROM dishes) FROM menu_items
    UNION ALL SELECT 'food_orders', id, updated_at, id IN (FROM heads) FROM food_orders
    UNION ALL SELECT 'inventory_items', id, updated_at, restaurant_id IN (FROM sites) FROM inventory_items
    UNION ALL SELECT 'expenses', id, updated_at, restaurant_id IN (FROM sites) FROM expenses
    UNION ALL SELECT 'deliveries', id, updated_at, order_id IN (FROM heads) FROM deliveries
    UNION ALL SELECT 'reviews', id, updated_at, order_id IN (FROM heads) FROM reviews
    UNION ALL SELECT 'order_items', id, updated_at, order_id IN (FROM heads) AND menu_item_id IN (FROM dishes)
              FROM order_items
    UNION ALL SELECT 'staff', id, updated_at, restaurant_id IN (FROM sites) AND id = min(id) OVER (PARTITION BY email)
              FROM staff
), judged AS (
    SELECT table_name, row_number() OVER (PARTITION BY table_name, row_id ORDER BY version DESC) = 1 AS is_kept,
           coalesce(has_sound_keys, false) AND NOT EXISTS (
               FROM faulty WHERE table_name = received.table_name AND row_id = received.row_id
                             AND version IS NOT DISTINCT FROM received.version
           ) AS is_sound
    FROM received
)
SELECT table_name, count(is_kept) AS rows_read, count(*) FILTER (NOT is_kept) AS rows_superseded,
       count(*) FILTER (is_kept AND NOT is_sound) AS rows_quarantined,
       count(*) FILTER (is_kept AND is_sound) AS rows_loaded
FROM unnest(['restaurants', 'customers', 'menu_items', 'food_orders', 'inventory_items', 'expenses', 'deliveries',
             'reviews', 'order_items', 'staff']) extracts (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
