-- Sales and margin of every dish at a known site.
WITH sold AS (
    SELECT menu_item_id AS id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS portions,
           sum(quantity * unit_price)::DECIMAL(30, 2) AS takings
    FROM order_items GROUP BY ALL
)
SELECT dish.id AS menu_item_id, dish.name AS item_name, site.name AS restaurant_name,
       coalesce(orders, 0) AS times_ordered, portions AS total_quantity_sold, takings AS total_revenue,
       (portions * cost)::DECIMAL(30, 2) AS total_cost, (takings - total_cost)::DECIMAL(30, 2) AS total_profit,
       100 * total_profit / nullif(takings, 0) AS profit_margin_percent
FROM menu_items dish LEFT JOIN sold USING (id) JOIN restaurants site ON site.id = restaurant_id
