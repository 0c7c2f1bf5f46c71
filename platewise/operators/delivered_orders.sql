-- The orders that count as revenue.
-- uses: dated_orders
SELECT * FROM dated_orders WHERE status = 'delivered'
