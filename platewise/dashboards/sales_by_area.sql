-- Revenue per quarter-degree square.
-- uses: delivered_orders
SELECT floor(location.lon * 4)::BIGINT AS cell_x, floor(location.lat * 4)::BIGINT AS cell_y,
       count(DISTINCT restaurant_id) AS site_count, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_percent
FROM delivered_orders JOIN restaurants site ON site.id = restaurant_id
WHERE location.lon + location.lat IS NOT NULL
GROUP BY 1, 2
