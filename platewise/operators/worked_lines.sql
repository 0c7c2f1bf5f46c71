-- Each line of a known order, with the minutes it took and the order's site and day.
-- uses: dated_orders
SELECT line.*, (epoch_us(line.updated_at) - epoch_us(line.created_at)) AS micros, micros / 6e7 AS minutes,
       head.restaurant_id, head.order_date, head.month, head.status AS order_status
FROM order_items line JOIN dated_orders head ON head.id = line.order_id
