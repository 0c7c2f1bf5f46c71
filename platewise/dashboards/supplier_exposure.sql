-- What the chain holds from each supplier, and what it is about to buy.
WITH supplied AS (
    SELECT *, json_extract(if(json_valid(supplier_info), supplier_info, NULL), '$.name') AS named,
           greatest(quantity, 0) * unit_cost::DECIMAL(20, 2) AS worth
    FROM inventory_items
)
SELECT coalesce(if(json_type(named) = 'VARCHAR', nullif(lower(trim(named ->> '$', ' ')), ''), NULL), 'unknown')
           AS supplier,
       count(DISTINCT restaurant_id) AS site_count, count(*) AS item_count, sum(worth)::DECIMAL(31, 4) AS stock_value,
       sum(if(expiry_date < DATE '2024-04-30', worth, 0))::DECIMAL(31, 4) AS expired_value,
       count(*) FILTER (quantity <= reorder_level) AS items_to_reorder,
       sum(if(quantity <= reorder_level, (2 * reorder_level - quantity) * unit_cost::DECIMAL(20, 2), 0))::DECIMAL(31, 4)
           AS reorder_cost
FROM supplied GROUP BY 1
