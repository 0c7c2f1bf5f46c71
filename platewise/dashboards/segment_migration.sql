-- Each month's buyers by the segment that they began and ended it in.
-- uses: delivered_orders
WITH buyers AS (
    SELECT month, sum(total_amount) AS spent, sum(spent) OVER history AS after,
           if(count(*) OVER history > 1, after - spent, NULL) AS before
    FROM delivered_orders WHERE customer_id IN (SELECT id FROM customers)
    GROUP BY customer_id, month
    WINDOW history AS (PARTITION BY customer_id ORDER BY month)
)
SELECT month,
       CASE WHEN before > 1000 THEN 'VIP' WHEN before > 500 THEN 'Regular' WHEN before IS NOT NULL THEN 'New'
            ELSE 'None' END AS from_segment,
       CASE WHEN after > 1000 THEN 'VIP' WHEN after > 500 THEN 'Regular' ELSE 'New' END AS to_segment,
       count(*) AS customer_count, sum(spent)::DECIMAL(20, 2) AS revenue
FROM buyers GROUP BY ALL
