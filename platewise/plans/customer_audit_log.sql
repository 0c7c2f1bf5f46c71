-- Each customer's accepted updates, applied one after another.
-- uses: accepted_customer_updates
WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY turn) AS step FROM accepted_customer_updates
), states AS (
    SELECT id, 0::BIGINT AS step, name, phone, address, preferences FROM customers
    UNION ALL
    SELECT id, calls.step,
           if(json_exists(document, '$.name'), document ->> 'name', name),
           if(json_exists(document, '$.phone'), document ->> 'phone', phone),
           if(json_exists(document, '$.address'), document ->> 'address', address),
           if(json_exists(document, '$.preferences'), document ->> 'preferences', preferences)
    FROM states JOIN calls ON customer_id = id AND calls.step = states.step + 1
)
SELECT request_id, customer_id, requested_at AS changed_at,
       concat_ws(',', if(was.address IS DISTINCT FROM now.address, 'address', NULL),
                      if(was.name IS DISTINCT FROM now.name, 'name', NULL),
                      if(was.phone IS DISTINCT FROM now.phone, 'phone', NULL),
                      if(was.preferences IS DISTINCT FROM now.preferences, 'preferences', NULL)) AS changed_columns,
       was.name AS old_name, now.name AS new_name, was.phone AS old_phone, now.phone AS new_phone,
       was.address AS old_address, now.address AS new_address,
       was.preferences AS old_preferences, now.preferences AS new_preferences
FROM calls
JOIN states was ON was.id = customer_id AND was.step = calls.step - 1
JOIN states now ON now.id = customer_id AND now.step = calls.step
