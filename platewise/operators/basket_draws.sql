-- What each accepted basket takes from each stock item.
-- uses: basket_verdicts, price_baskets, recipes
SELECT inventory_item_id, request_id, requested_at, sum(quantity) AS units
FROM basket_verdicts JOIN price_baskets USING (request_id) JOIN recipes USING (menu_item_id, restaurant_id)
WHERE outcome = 'accepted'
GROUP BY ALL
