-- The ten best-earning sites of each month.
-- uses: delivered_orders
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY sum(total_amount) DESC, restaurant_id))::INT AS site_rank,
       restaurant_id, name AS restaurant_name, sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS order_count,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share_percent
FROM delivered_orders JOIN restaurants site ON site.id = restaurant_id
GROUP BY month, restaurant_id, name
QUALIFY site_rank <= 10
