-- Revenue per site and day, beside the site's previous day of trade.
-- uses: delivered_orders
SELECT restaurant_id, site.name AS restaurant_name, order_date, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT customer_id) AS unique_customers,
       lag(total_revenue) OVER (PARTITION BY restaurant_id ORDER BY order_date) AS prev_day_revenue,
       100 * (total_revenue - prev_day_revenue) / nullif(prev_day_revenue, 0) AS revenue_growth_percent
FROM delivered_orders JOIN restaurants site ON site.id = restaurant_id
GROUP BY restaurant_id, site.name, order_date
