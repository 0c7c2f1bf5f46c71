-- The verdict on each status request.
-- uses: distinct_requests, status_steps
SELECT request_id, asked.order_id, asked.new_status,
       CASE is_accepted WHEN true THEN 'accepted' WHEN false THEN 'invalid_transition' ELSE 'unknown_order' END
           AS outcome,
       status_before, status_after
FROM distinct_requests asked LEFT JOIN status_steps USING (request_id)
WHERE kind = 'status'
