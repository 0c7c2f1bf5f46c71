-- The three best-earning hours of each site.
-- uses: delivered_orders
WITH hours AS (
    SELECT restaurant_id, hour(order_time)::INT AS hour_of_day, sum(total_amount)::DECIMAL(20, 2) AS revenue,
           count(*) AS order_count
    FROM delivered_orders GROUP BY ALL
)
SELECT restaurant_id, (row_number() OVER (site ORDER BY revenue DESC, hour_of_day))::INT AS hour_rank,
       hour_of_day, revenue, order_count, 100 * revenue / nullif(sum(revenue) OVER site, 0) AS revenue_share_percent
FROM hours
WINDOW site AS (PARTITION BY restaurant_id)
QUALIFY hour_rank <= 3
