-- Each buying customer's fifth of the chain by recency, frequency and spend.
-- uses: customer_insights
SELECT customer_id, (DATE '2024-04-30' - last_order_date::DATE)::INT AS recency_days, total_orders AS order_count,
       total_spent,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date::DATE) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM customer_insights
