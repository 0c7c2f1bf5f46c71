-- Each calendar day of each site beside the sums over the days before it.
-- uses: delivered_orders
WITH sales AS (
    SELECT restaurant_id, order_date AS sold_on, sum(total_amount) AS amount FROM delivered_orders GROUP BY ALL
), calendar AS (
    SELECT restaurant_id, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales GROUP BY restaurant_id
)
SELECT restaurant_id, order_date, sum(if(order_date = sold_on, amount, 0))::DECIMAL(20, 2) AS revenue,
       sum(if(order_date - sold_on <= 6, amount, 0))::DECIMAL(20, 2) AS revenue_7d,
       sum(if(order_date - sold_on BETWEEN 7 AND 13, amount, 0))::DECIMAL(20, 2) AS revenue_prev_7d,
       sum(if(order_date - sold_on < day(order_date), amount, 0))::DECIMAL(20, 2) AS revenue_month_to_date,
       100 * (revenue_7d - revenue_prev_7d) / nullif(revenue_prev_7d, 0) AS weekly_growth_percent
FROM calendar JOIN sales USING (restaurant_id)
WHERE sold_on <= order_date
GROUP BY 1, 2
