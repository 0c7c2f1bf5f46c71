-- Line revenue by month, site and category, with subtotals.
-- uses: worked_lines
SELECT CASE grouping(month, line.restaurant_id, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'site' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month, line.restaurant_id, category, sum(quantity * unit_price)::DECIMAL(30, 2) AS revenue,
       sum(quantity)::BIGINT AS quantity_sold, count(DISTINCT order_id) AS order_count
FROM worked_lines line JOIN menu_items dish ON dish.id = menu_item_id
WHERE order_status = 'delivered'
GROUP BY ROLLUP (month, line.restaurant_id, category)
HAVING order_count > 0
