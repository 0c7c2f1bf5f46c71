-- The menu after all valid dish requests.
-- uses: accepted_dishes
WITH latest AS (
    SELECT *, min(requested_at) OVER (PARTITION BY id) AS first_at FROM accepted_dishes
    QUALIFY turn = max(turn) OVER (PARTITION BY id)
)
SELECT id AS menu_item_id, latest.restaurant_id, latest.name, latest.category,
       round(latest.price, 2)::DECIMAL(10, 2) AS price, round(latest.cost, 2)::DECIMAL(10, 2) AS cost,
       latest.preparation_time, latest.availability,
       if(dish.id IS NULL, first_at, created_at) AS created_at, requested_at AS updated_at
FROM latest LEFT JOIN menu_items dish USING (id)
UNION ALL
SELECT id, restaurant_id, name, category, price, cost, preparation_time, availability, created_at, updated_at
FROM menu_items ANTI JOIN latest USING (id)
