-- A trading day between two closes, with each request looking back over all that came before it.
-- uses: distinct_requests, accepted_dishes, price_baskets, recipes, driver_distances
WITH RECURSIVE active AS (
    SELECT id AS restaurant_id FROM restaurants WHERE status = 'active'
), live AS (
    FROM food_orders
    WHERE NOT (order_time::DATE = DATE '2024-04-29' AND status IN ('delivered', 'cancelled')
               AND restaurant_id IN (FROM active))
), elements AS (
    SELECT request_id, line.menu_item_id, line.quantity,
           CASE WHEN dish.id IS NULL THEN unit_price
                WHEN dish.restaurant_id = asked.restaurant_id THEN round(dish.price, 2)::DECIMAL(10, 2) END AS price
    FROM price_baskets line JOIN distinct_requests asked USING (request_id)
    ASOF LEFT JOIN accepted_dishes dish ON dish.id = line.menu_item_id AND asked.turn > dish.turn
), placed AS (
    SELECT request_id, turn, requested_at, restaurant_id, coalesce(sum(quantity * price::DECIMAL(20, 2)), 0) AS amount
    FROM distinct_requests LEFT JOIN elements line USING (request_id)
    WHERE kind = 'order' AND (payload IS NULL OR json_type(document) = 'ARRAY')
      AND customer_id IN (SELECT id FROM customers) AND restaurant_id IN (SELECT id FROM restaurants)
    GROUP BY ALL HAVING count(line.request_id) = count(quantity * price::DECIMAL(20, 2)) AND abs(amount) < 100000000
), queue AS (
    SELECT turn, order_id, row_number() OVER (ORDER BY turn) AS place
    FROM distinct_requests JOIN live ON live.id = order_id JOIN restaurants site ON site.id = live.restaurant_id
    WHERE kind = 'dispatch' AND site.location.lon + site.location.lat IS NOT NULL
), calls AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY turn) AS step
    FROM (SELECT turn, order_id, new_status, false AS is_dispatch FROM distinct_requests WHERE kind = 'status'
          UNION ALL
          SELECT turn, order_id, 'in_delivery', true FROM queue
          WHERE place <= (SELECT count(DISTINCT driver_id) FROM driver_distances))
), walk AS (
    SELECT id AS order_id, restaurant_id, 0::BIGINT AS step, 0::BIGINT AS turn, status, false AS is_dispatch,
           false AS is_accepted
    FROM live
    UNION ALL
    SELECT calls.order_id, restaurant_id, calls.step, calls.turn,
           if(calls.is_dispatch OR allowed, new_status, status), calls.is_dispatch, allowed AND NOT calls.is_dispatch
    FROM walk JOIN calls ON calls.order_id = walk.order_id AND calls.step = walk.step + 1,
    LATERAL (SELECT coalesce(status || '>' || new_status IN (
        'pending>confirmed', 'confirmed>preparing', 'preparing>ready', 'ready>in_delivery', 'in_delivery>delivered',
        'pending>cancelled', 'confirmed>cancelled', 'preparing>cancelled'), false) AS allowed)
), movements AS (
    SELECT inventory_item_id, turn, -quantity AS units
    FROM placed JOIN elements USING (request_id) JOIN recipes USING (menu_item_id, restaurant_id)
    UNION ALL
    SELECT inventory_item_id, turn, quantity
    FROM walk JOIN order_items USING (order_id) JOIN recipes USING (menu_item_id, restaurant_id)
    WHERE is_accepted AND walk.status = 'cancelled'
), looks AS (
    SELECT restaurant_id, kind, reorder_level,
           quantity + (SELECT coalesce(sum(units), 0) FROM movements WHERE inventory_item_id = id AND turn < moment)
               AS on_hand
    FROM (SELECT restaurant_id, kind, turn AS moment FROM distinct_requests WHERE kind = 'reorder'
          UNION ALL SELECT id, 'opening', 0 FROM restaurants
          UNION ALL SELECT id, 'closing', 9223372036854775807 FROM restaurants)
    JOIN inventory_items USING (restaurant_id)
), closed AS (
    SELECT restaurant_id, status, total_amount FROM food_orders WHERE order_time::DATE = DATE '2024-04-29'
    UNION ALL
    SELECT restaurant_id, (SELECT arg_max(status, step) FROM walk WHERE order_id = id), total_amount
    FROM live WHERE order_time::DATE = DATE '2024-04-30'
    UNION ALL
    SELECT restaurant_id, 'pending', amount FROM placed WHERE requested_at::DATE = DATE '2024-04-30'
), parts AS (
    SELECT restaurant_id, 1 AS orders, amount FROM placed
    UNION ALL BY NAME
    SELECT restaurant_id, is_accepted, is_dispatch FROM walk
    UNION ALL BY NAME
    SELECT restaurant_id, kind, on_hand, if(on_hand <= reorder_level, 2 * reorder_level - on_hand, NULL) AS wanted FROM looks
    UNION ALL BY NAME
    FROM closed SEMI JOIN active USING (restaurant_id)
)
SELECT site.id AS restaurant_id, count(orders) AS orders_placed, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS order_value,
       count(*) FILTER (is_accepted) AS status_changes, count(*) FILTER (is_dispatch) AS dispatches,
       coalesce(sum(wanted) FILTER (kind = 'reorder'), 0)::DECIMAL(30, 2) AS reordered_quantity,
       coalesce(sum(on_hand) FILTER (kind = 'closing'), 0)::DECIMAL(30, 2) AS closing_stock,
       coalesce(sum(total_amount) FILTER (parts.status = 'delivered'), 0)::DECIMAL(20, 2) AS total_revenue,
       count(*) FILTER (parts.status IN ('delivered', 'cancelled')) AS archived_orders,
       count(wanted) FILTER (kind <> 'reorder' AND site.status = 'active') AS purchase_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS report_revenue
FROM restaurants site LEFT JOIN parts ON parts.restaurant_id = site.id
GROUP BY site.id
