-- The outcome of each order request, and what the accepted ones store.
-- uses: basket_verdicts, basket_draws
SELECT request_id, outcome, requested_at AS order_time, line_count, amount::DECIMAL(10, 2) AS total_amount,
       (SELECT coalesce(sum(units), 0) FROM basket_draws WHERE request_id = basket.request_id)::BIGINT AS stock_units
FROM basket_verdicts basket WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM basket_verdicts WHERE outcome <> 'accepted'
