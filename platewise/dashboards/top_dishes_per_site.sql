-- The five best-earning dishes of each selling site.
-- uses: worked_lines
WITH sold AS (
    SELECT line.restaurant_id, menu_item_id, name AS item_name, sum(quantity * unit_price)::DECIMAL(30, 2) AS revenue,
           sum(quantity)::BIGINT AS quantity_sold
    FROM worked_lines line JOIN menu_items dish ON dish.id = menu_item_id
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT restaurant_id,
       (row_number() OVER (PARTITION BY restaurant_id ORDER BY revenue DESC, menu_item_id))::INT AS dish_rank,
       menu_item_id, item_name, revenue, quantity_sold
FROM sold
QUALIFY dish_rank <= 5
