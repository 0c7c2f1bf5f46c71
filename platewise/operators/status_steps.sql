-- The status requests of each known order, applied one after another.
-- uses: distinct_requests
WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY turn) AS step
    FROM distinct_requests WHERE kind = 'status'
), moves (source, target) AS (
    VALUES ('pending', 'confirmed'), ('confirmed', 'preparing'), ('preparing', 'ready'),
           ('ready', 'in_delivery'), ('in_delivery', 'delivered'),
           ('pending', 'cancelled'), ('confirmed', 'cancelled'), ('preparing', 'cancelled')
), walk AS (
    SELECT id AS order_id, 0::BIGINT AS step, status AS status_before, status AS status_after FROM food_orders
    UNION ALL
    SELECT calls.order_id, calls.step, walk.status_after, coalesce(target, walk.status_after)
    FROM walk
    JOIN calls ON calls.order_id = walk.order_id AND calls.step = walk.step + 1
    LEFT JOIN moves ON source = walk.status_after AND target = new_status
)
SELECT request_id, requested_at, order_id, step, new_status, status_before, status_after,
       status_before <> status_after AS is_accepted
FROM walk JOIN calls USING (order_id, step)
