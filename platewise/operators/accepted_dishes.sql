-- The dishes that valid dish requests describe.
-- uses: distinct_requests
WITH sent AS (
    SELECT lower(document ->> 'id') AS id, restaurant_id, document ->> 'name' AS name,
           document ->> 'category' AS category,
           try_cast(document ->> 'price' AS DECIMAL(38, 20)) AS price,
           try_cast(document ->> 'cost' AS DECIMAL(38, 20)) AS cost,
           try_cast(document ->> 'preparation_time' AS INT) AS preparation_time,
           if(json_exists(document, '$.availability'), (document ->> 'availability') = 'true', true) AS availability,
           requested_at, turn
    FROM distinct_requests
    WHERE kind = 'dish' AND restaurant_id IN (SELECT id FROM restaurants)
      AND json_type(document, ['$.id', '$.name', '$.category']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
      AND json_type(document, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(document, '$.cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(document, '$.preparation_time') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(document, '$.availability'), 'NULL') IN ('BOOLEAN', 'NULL')
)
FROM sent
WHERE length(name) <= 100 AND length(category) <= 50 AND preparation_time IS NOT NULL
  AND price BETWEEN 0 AND 99999999.99 AND cost BETWEEN 0 AND 99999999.99
