-- Two dishes that share at least five baskets of a site.
-- uses: basket_contents
SELECT a.restaurant_id, a.dish AS dish_a, b.dish AS dish_b, count(*) AS pair_orders,
       any_value(a.dish_baskets) AS orders_a, any_value(b.dish_baskets) AS orders_b,
       pair_orders / orders_a AS confidence, pair_orders * any_value(a.site_baskets) / (orders_a * orders_b) AS lift
FROM basket_contents a JOIN basket_contents b ON a.order_id = b.order_id AND a.dish < b.dish
GROUP BY 1, 2, 3
HAVING pair_orders >= 5
