-- Each past buyer, and whether they ordered again in the four weeks that are held out.
-- uses: delivered_orders
SELECT customer_id, count(*) FILTER (order_date < '2024-04-01') AS past_orders,
       bool_or(order_date BETWEEN '2024-04-01' AND '2024-04-28') AS did_return
FROM delivered_orders WHERE customer_id IN (SELECT id FROM customers)
GROUP BY 1 HAVING past_orders > 0
