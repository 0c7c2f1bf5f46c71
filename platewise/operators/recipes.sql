-- Each dish with each distinct stock item of its recipe, and the site that holds the item.
SELECT DISTINCT entry.menu_item_id, item.id AS inventory_item_id, item.restaurant_id
FROM (SELECT id AS menu_item_id, unnest(ingredient_ids) AS ingredient FROM menu_items) entry
JOIN inventory_items item ON item.id = entry.ingredient
