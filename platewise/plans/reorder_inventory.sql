-- The purchase orders that each reorder request raises.
-- uses: distinct_requests
SELECT request_id, id AS inventory_item_id, restaurant_id, (2 * reorder_level - quantity)::DECIMAL(20, 2) AS quantity,
       'pending' AS status, requested_at::DATE + 2 AS expected_delivery_date
FROM distinct_requests JOIN inventory_items item USING (restaurant_id)
WHERE kind = 'reorder' AND item.quantity <= reorder_level
