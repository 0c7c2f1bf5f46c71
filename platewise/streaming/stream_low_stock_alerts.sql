-- The first basket that leaves each stock item at or below its reorder level.
-- uses: basket_draws
WITH ledger AS (
    SELECT inventory_item_id, restaurant_id, request_id, requested_at AS alerted_at,
           (quantity - sum(units) OVER (PARTITION BY id ORDER BY requested_at, request_id))::DECIMAL(20, 2)
               AS quantity_left,
           reorder_level
    FROM basket_draws JOIN inventory_items ON id = inventory_item_id
    WHERE quantity > reorder_level
)
SELECT * EXCLUDE (reorder_level), (2 * reorder_level - quantity_left)::DECIMAL(20, 2) AS reorder_quantity
FROM ledger
WHERE quantity_left <= reorder_level
QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY alerted_at, request_id) = 1
