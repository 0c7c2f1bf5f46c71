-- Profit and loss of each known site in each month with sales.
-- uses: delivered_orders, booked_expenses
WITH postings AS (
    SELECT restaurant_id, month, total_amount AS earned FROM delivered_orders
    UNION ALL BY NAME
    SELECT restaurant_id, month, amount AS spent, category FROM booked_expenses
)
SELECT restaurant_id, site.name AS restaurant_name, month::TIMESTAMPTZ AS month,
       sum(earned)::DECIMAL(20, 2) AS total_revenue, coalesce(sum(spent), 0)::DECIMAL(20, 2) AS total_expenses,
       coalesce(sum(spent) FILTER (category = 'staff'), 0)::DECIMAL(20, 2) AS staff_costs,
       (total_revenue - total_expenses)::DECIMAL(20, 2) AS net_profit,
       coalesce(100 * net_profit / nullif(total_revenue, 0), 0) AS profit_margin_percent
FROM postings JOIN restaurants site ON site.id = restaurant_id
GROUP BY 1, 2, 3
HAVING count(earned) > 0
