-- Each line whose dish holds something that its customer is allergic to.
WITH contents AS (
    SELECT line.id AS order_item_id, order_id, head.restaurant_id, customer_id, menu_item_id, order_time, head.status,
           if(json_valid(preferences), preferences, NULL) ->> '$.allergies[*]' AS allergies,
           lower(trim(unnest(allergens), ' ')) AS allergen
    FROM order_items line JOIN food_orders head ON head.id = order_id
    JOIN menu_items dish ON dish.id = menu_item_id JOIN customers account ON account.id = customer_id
    WHERE line.status <> 'cancelled' AND head.status <> 'cancelled'
)
SELECT order_item_id, order_id, restaurant_id, customer_id, menu_item_id, order_time,
       string_agg(DISTINCT allergen, ',' ORDER BY allergen) AS allergens,
       status IN ('pending', 'confirmed', 'preparing', 'ready') AS is_preventable
FROM contents
WHERE allergen <> '' AND list_contains([lower(trim(entry, ' ')) FOR entry IN allergies], allergen)
GROUP BY ALL
