-- The stock after all accepted baskets.
-- uses: basket_draws
SELECT id AS inventory_item_id, restaurant_id, coalesce(sum(units), 0)::BIGINT AS consumed,
       (item.quantity - consumed)::DECIMAL(20, 2) AS quantity,
       coalesce(max(requested_at), item.updated_at) AS updated_at
FROM inventory_items item LEFT JOIN basket_draws ON inventory_item_id = id
GROUP BY id, restaurant_id, item.quantity, item.updated_at
