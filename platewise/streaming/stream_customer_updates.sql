-- Each updated customer as their last audit row leaves them.
-- uses: customer_audit_log
SELECT customer_id, new_name AS name, new_phone AS phone, new_address AS address, new_preferences AS preferences,
       changed_at AS updated_at, count(*) OVER (PARTITION BY customer_id) AS audit_rows
FROM customer_audit_log
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, request_id DESC) = 1
