-- The least-squares line of quantity on price for each dish.
SELECT menu_item_id, restaurant_id, count(*) AS line_count, avg(unit_price) AS avg_price,
       avg(quantity) AS avg_quantity, regr_slope(quantity, unit_price) AS slope,
       slope * avg_price / nullif(avg_quantity, 0) AS elasticity
FROM order_items JOIN menu_items dish ON dish.id = menu_item_id
WHERE status <> 'cancelled'
GROUP BY 1, 2
HAVING line_count >= 20 AND count(DISTINCT unit_price) >= 2
