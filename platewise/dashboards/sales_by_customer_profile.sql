-- Customers and purchases per home city and diet.
-- uses: account_spend
WITH profiles AS (
    SELECT purchases, spent, json_extract(if(json_valid(address), address, NULL), '$.city') AS home,
           json_extract(if(json_valid(preferences), preferences, NULL), '$.diet') AS eats
    FROM account_spend
)
SELECT coalesce(if(json_type(home) = 'VARCHAR', nullif(lower(trim(home ->> '$', ' ')), ''), NULL), 'unknown') AS city,
       coalesce(if(json_type(eats) = 'VARCHAR', nullif(lower(trim(eats ->> '$', ' ')), ''), NULL), 'unknown') AS diet,
       count(*) AS customer_count, count(*) FILTER (purchases > 0) AS buying_customers,
       sum(purchases)::BIGINT AS order_count, sum(spent)::DECIMAL(20, 2) AS revenue,
       revenue / nullif(order_count, 0) AS avg_order_value
FROM profiles
GROUP BY 1, 2
