-- What closing a site's day finds: its takings, its mean order in cents and its finished orders.
-- uses: dated_orders
SELECT restaurant_id, order_date AS business_date,
       sum(total_amount) FILTER (status = 'delivered') AS takings,
       count(*) FILTER (status = 'delivered') AS orders,
       (sign(takings) * ((abs(takings * 200)::HUGEINT + orders) // (2 * nullif(orders, 0)))) * 0.01 AS mean_order,
       count(*) FILTER (status IN ('delivered', 'cancelled')) AS finished, sum(total_amount) AS all_amounts
FROM dated_orders
GROUP BY 1, 2
