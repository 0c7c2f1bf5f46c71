-- The distinct dishes of each delivered order, with the site's number of baskets, and of those with the dish.
-- uses: worked_lines
SELECT *, count(DISTINCT order_id) OVER (PARTITION BY restaurant_id) AS site_baskets,
       count(*) OVER (PARTITION BY restaurant_id, dish) AS dish_baskets
FROM (SELECT DISTINCT restaurant_id, order_id, menu_item_id AS dish FROM worked_lines WHERE order_status = 'delivered')
