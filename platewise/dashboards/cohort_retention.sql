-- How many of each week's new customers order again in each later week.
-- uses: delivered_orders
WITH purchases AS (
    SELECT customer_id, total_amount, date_trunc('week', order_date)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM delivered_orders
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       100 * active_customers / cohort_size AS retention_percent
FROM purchases JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
