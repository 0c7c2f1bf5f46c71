-- How many portions of each dish the stock of its site allows.
-- uses: recipes
WITH ingredients AS (
    SELECT menu_item_id, recipes.restaurant_id, id, name,
           if(expiry_date < DATE '2024-04-30' OR quantity < 0, 0, floor(quantity))::BIGINT AS portions
    FROM recipes JOIN inventory_items ON id = inventory_item_id
)
SELECT dish.id AS menu_item_id, dish.restaurant_id, dish.name AS item_name, portions AS portions_possible,
       scarcest.id AS limiting_item_id, scarcest.name AS limiting_item_name,
       CASE WHEN availability AND portions = 0 THEN 'withdraw' WHEN NOT availability AND portions > 0 THEN 'offer'
            ELSE 'keep' END AS advice
FROM menu_items dish
LEFT JOIN ingredients scarcest ON scarcest.menu_item_id = dish.id AND scarcest.restaurant_id = dish.restaurant_id
QUALIFY row_number() OVER (PARTITION BY dish.id ORDER BY portions, scarcest.id) = 1
