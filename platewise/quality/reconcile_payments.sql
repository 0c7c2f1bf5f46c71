-- Order amounts by state of delivery and of payment.
-- uses: dated_orders
SELECT restaurant_id, month, coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method,
       count(*) AS order_count,
       sum(if(status = 'delivered', total_amount, 0))::DECIMAL(20, 2) AS revenue,
       sum(if(payment_status = 'completed', total_amount, 0))::DECIMAL(20, 2) AS collected,
       sum(if(payment_status = 'refunded', total_amount, 0))::DECIMAL(20, 2) AS refunded,
       sum(if(status = 'delivered' AND payment_status IN ('pending', 'failed'), total_amount, 0))::DECIMAL(20, 2)
           AS delivered_unpaid,
       sum(if(status = 'cancelled' AND payment_status = 'completed', total_amount, 0))::DECIMAL(20, 2) AS refunds_due
FROM dated_orders
GROUP BY 1, 2, 3
