-- Chain-wide key figures per month.
-- uses: delivered_orders, booked_expenses, counted_reviews
WITH months AS (
    SELECT month, count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
           count(DISTINCT customer_id) AS unique_customers, lag(total_revenue) OVER (ORDER BY month) AS previous
    FROM delivered_orders GROUP BY month
)
SELECT months.* EXCLUDE (previous), spent::DECIMAL(20, 2) AS total_expenses,
       (total_revenue - spent)::DECIMAL(20, 2) AS net_profit,
       (SELECT avg(rating) FROM counted_reviews WHERE date_trunc('month', review_date)::DATE = month) AS avg_rating,
       (SELECT avg(if(actual_delivery_time <= estimated_delivery_time, 100, 0)) FROM deliveries
        WHERE status = 'delivered' AND date_trunc('month', pickup_time)::DATE = month) AS on_time_rate,
       100 * (total_revenue - previous) / nullif(previous, 0) AS revenue_growth_percent
FROM months, LATERAL (SELECT coalesce(sum(amount), 0) AS spent FROM booked_expenses WHERE month = months.month)
