-- Each dish against the mean popularity and profit of its menu.
-- uses: worked_lines
WITH dishes AS (
    SELECT dish.id AS menu_item_id, dish.restaurant_id, coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
           coalesce(sum(quantity * (unit_price - cost)), 0)::DECIMAL(30, 2) AS profit
    FROM menu_items dish LEFT JOIN worked_lines ON menu_item_id = dish.id AND order_status = 'delivered'
    GROUP BY 1, 2
), compared AS (
    SELECT *, (sum(quantity_sold) OVER menu)::BIGINT AS portions,
           10 * quantity_sold * count(*) OVER menu >= 7 * portions AS is_popular,
           portions <> 0 AND sign(portions) * (profit * portions - sum(profit) OVER menu * quantity_sold) >= 0
               AS is_profitable
    FROM dishes
    WINDOW menu AS (PARTITION BY restaurant_id)
)
SELECT menu_item_id, restaurant_id, quantity_sold, profit,
       CASE WHEN quantity_sold <= 0 THEN 'unsold' WHEN is_popular THEN if(is_profitable, 'star', 'plowhorse')
            ELSE if(is_profitable, 'puzzle', 'dog') END AS menu_class
FROM compared
