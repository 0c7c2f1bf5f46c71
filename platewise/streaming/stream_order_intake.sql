-- Accepted and rejected baskets per requested site and hour.
-- uses: basket_verdicts
SELECT restaurant_id, date_trunc('hour', requested_at) AS hour_start,
       count(*) FILTER (outcome = 'accepted') AS accepted_orders,
       count(*) FILTER (outcome <> 'accepted') AS rejected_requests,
       sum(if(outcome = 'accepted', line_count, 0))::BIGINT AS line_count,
       sum(if(outcome = 'accepted', amount, 0))::DECIMAL(20, 2) AS order_value
FROM basket_verdicts
GROUP BY ALL
