-- The customer requests that pass every test.
-- uses: distinct_requests
SELECT * FROM distinct_requests
WHERE kind = 'customer' AND customer_id IN (SELECT id FROM customers) AND json_type(document) = 'OBJECT'
  AND coalesce(json_type(document, '$.name'), 'VARCHAR') = 'VARCHAR'
  AND coalesce(json_type(document, '$.phone'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(document, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(document, '$.preferences'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(length(document ->> 'name'), 0) <= 100
  AND coalesce(length(document ->> 'phone'), 0) <= 20
