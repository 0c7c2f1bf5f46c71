-- What each line that was cooked took from the stock of its site.
-- uses: worked_lines, recipes
SELECT inventory_item_id, order_id, order_date, quantity
FROM worked_lines JOIN recipes USING (menu_item_id, restaurant_id)
WHERE status <> 'cancelled' AND order_status <> 'cancelled'
