-- Takings, losses, costs and profit per site and month.
-- uses: dated_orders, worked_lines, booked_expenses
WITH postings (restaurant_id, month, account, amount) AS (
    SELECT restaurant_id, month, 'order ' || status, total_amount::DECIMAL(30, 2) FROM dated_orders
    UNION ALL SELECT restaurant_id, month, 'payment ' || payment_status, total_amount FROM dated_orders
    UNION ALL SELECT restaurant_id, month, 'expense', amount FROM booked_expenses
    UNION ALL SELECT restaurant_id, month, 'expense ' || category, amount FROM booked_expenses
    UNION ALL SELECT line.restaurant_id, month, 'food', quantity * cost::DECIMAL(20, 2)
              FROM worked_lines line JOIN menu_items dish ON dish.id = menu_item_id WHERE order_status = 'delivered'
), months AS (
    SELECT restaurant_id, month,
           sum(if(account = 'order delivered', amount, 0))::DECIMAL(30, 2) AS revenue,
           sum(if(account = 'order cancelled', amount, 0))::DECIMAL(30, 2) AS cancelled_value,
           sum(if(account = 'payment refunded', amount, 0))::DECIMAL(30, 2) AS refunds,
           sum(if(account = 'food', amount, 0))::DECIMAL(30, 2) AS food_cost,
           sum(if(account = 'expense staff', amount, 0))::DECIMAL(30, 2) AS staff_costs,
           sum(if(account = 'expense inventory', amount, 0))::DECIMAL(30, 2) AS inventory_costs,
           sum(if(account = 'expense', amount, 0))::DECIMAL(30, 2) AS total_expenses,
           (revenue - total_expenses)::DECIMAL(30, 2) AS net_profit
    FROM postings WHERE restaurant_id IS NOT NULL GROUP BY 1, 2
)
SELECT *,
       (sum(net_profit) OVER (PARTITION BY restaurant_id, year(month) ORDER BY month))::DECIMAL(30, 2)
           AS profit_year_to_date,
       100 * food_cost / nullif(revenue, 0) AS food_cost_percent,
       100 * staff_costs / nullif(revenue, 0) AS staff_cost_percent
FROM months
