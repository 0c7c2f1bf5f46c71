-- Days of cover and expected waste at the rate of the last 28 days.
-- uses: ingredient_draws
WITH stock AS (
    SELECT *, greatest(quantity, 0) AS on_hand, greatest(expiry_date - DATE '2024-04-30', 0) AS days_left,
           (SELECT coalesce(sum(quantity), 0) FROM ingredient_draws
            WHERE inventory_item_id = id AND order_date BETWEEN DATE '2024-04-02' AND DATE '2024-04-29') AS used
    FROM inventory_items
)
SELECT id AS inventory_item_id, restaurant_id, used::BIGINT AS units_28d,
       on_hand / nullif(used / 28, 0) AS days_of_cover,
       if(expiry_date IS NULL, NULL,
          ((greatest((on_hand * 2800)::HUGEINT - 100 * used * days_left, 0) + 14) // 28) * 0.01
       )::DECIMAL(20, 2) AS expiring_units,
       (expiring_units * unit_cost)::DECIMAL(31, 4) AS expiring_value
FROM stock
