-- Where each order is stored once the requested days are closed.
-- uses: requested_closes, dated_orders
SELECT id AS order_id,
       if(business_date IS NOT NULL AND status IN ('delivered', 'cancelled'), 'archive', 'live') AS stored_in,
       head.restaurant_id, order_time, status, total_amount, updated_at
FROM dated_orders head
LEFT JOIN requested_closes closed ON closed.restaurant_id = head.restaurant_id AND business_date = order_date
