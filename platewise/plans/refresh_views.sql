-- The size and control total of each view.
-- uses: daily_revenue, kitchen_performance, menu_performance, customer_insights, delivery_performance
-- uses: inventory_analysis, staff_performance, feedback_analysis, financial_performance, peak_hours_analysis
SELECT view_name, row_count, coalesce(control, 0)::DECIMAL(30, 2) AS control_total
FROM (
    SELECT 'daily_revenue', count(*), sum(total_revenue) FROM daily_revenue
    UNION ALL SELECT 'kitchen_performance', count(*), sum(total_orders)::BIGINT FROM kitchen_performance
    UNION ALL SELECT 'menu_performance', count(*), sum(total_profit) FROM menu_performance
    UNION ALL SELECT 'customer_insights', count(*), sum(total_spent) FROM customer_insights
    UNION ALL SELECT 'delivery_performance', count(*), sum(total_deliveries)::BIGINT FROM delivery_performance
    UNION ALL SELECT 'inventory_analysis', count(*), sum(current_quantity) FROM inventory_analysis
    UNION ALL SELECT 'staff_performance', count(*), sum(orders_handled)::BIGINT FROM staff_performance
    UNION ALL SELECT 'feedback_analysis', count(*), sum(total_reviews)::BIGINT FROM feedback_analysis
    UNION ALL SELECT 'financial_performance', count(*), sum(net_profit) FROM financial_performance
    UNION ALL SELECT 'peak_hours_analysis', count(*), sum(total_revenue) FROM peak_hours_analysis
) views (view_name, row_count, control)
