-- The current stock at the site of each requested period.
-- uses: requested_periods
SELECT site AS restaurant_id, start_date, end_date, count(*) FILTER (quantity <= reorder_level) AS low_stock_items,
       avg(100 * quantity / reorder_level) FILTER (reorder_level <> 0) AS avg_stock_level
FROM requested_periods LEFT JOIN inventory_items ON restaurant_id = site
GROUP BY 1, 2, 3
