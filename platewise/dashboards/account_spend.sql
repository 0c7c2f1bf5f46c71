-- Every customer account with its delivered orders and their value.
-- uses: delivered_orders
SELECT *
FROM customers account, LATERAL (
    SELECT count(*) AS purchases, coalesce(sum(total_amount), 0) AS spent
    FROM delivered_orders WHERE customer_id = account.id
)
