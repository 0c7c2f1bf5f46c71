-- Every measure that the stored JSON report of a period holds.
-- uses: period_revenue, period_satisfaction, period_operations, stock_health, period_expenses
SELECT *, 100 * (total_revenue - total_expenses) / nullif(total_revenue, 0) AS profit_margin
FROM period_revenue
NATURAL JOIN period_satisfaction NATURAL JOIN period_operations
NATURAL JOIN stock_health NATURAL JOIN period_expenses
