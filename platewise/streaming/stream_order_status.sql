-- Where each order with status requests ends up.
-- uses: status_steps
SELECT order_id, arg_max(status_after, step) AS status, count(*) FILTER (is_accepted) AS accepted_changes,
       count(*) FILTER (NOT is_accepted) AS rejected_changes,
       coalesce(max(requested_at) FILTER (is_accepted), any_value(updated_at)) AS updated_at
FROM status_steps JOIN food_orders ON id = order_id
GROUP BY order_id
