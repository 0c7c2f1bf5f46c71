-- Every customer after all accepted updates.
-- uses: stream_customer_updates
SELECT customer_id, fresh.name, email, fresh.phone, fresh.address, fresh.preferences, fresh.updated_at,
       audit_rows AS updates_applied
FROM stream_customer_updates fresh JOIN customers ON id = customer_id
UNION ALL
SELECT id, name, email, phone, address, preferences, updated_at, 0
FROM customers ANTI JOIN stream_customer_updates ON id = customer_id
