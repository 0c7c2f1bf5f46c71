-- One wide row per order.
-- uses: dated_orders, worked_lines, counted_reviews
SELECT head.id AS order_id, restaurant_id, site.name AS restaurant_name, customer_id, order_date, head.status,
       total_amount, cooking.*, trips.*, ratings.*
FROM dated_orders head LEFT JOIN restaurants site ON site.id = restaurant_id,
LATERAL (SELECT count(*) AS line_count, avg(minutes) AS avg_preparation_time
         FROM worked_lines WHERE order_id = head.id) cooking,
LATERAL (SELECT count(*) AS delivery_attempts, min(actual_delivery_time) FILTER (status = 'delivered') AS delivered_at
         FROM deliveries WHERE order_id = head.id) trips,
LATERAL (SELECT count(*) AS review_count, avg(rating) AS avg_rating
         FROM counted_reviews WHERE order_id = head.id) ratings
