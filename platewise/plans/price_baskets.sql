-- Each element of each basket with its price.
-- uses: distinct_requests
WITH elements AS (
    SELECT request_id, restaurant_id, unnest(document -> '$[*]') AS element,
           generate_subscripts(document -> '$[*]', 1)::INT AS line_no
    FROM distinct_requests WHERE kind = 'order' AND json_type(document) = 'ARRAY'
), lines AS (
    SELECT request_id, restaurant_id, line_no,
           if(json_type(element, '$.menu_item_id') = 'VARCHAR', lower(element ->> 'menu_item_id'), NULL) AS id,
           if(regexp_full_match(element ->> 'quantity', '[0-9]+'),
              nullif(try_cast(element ->> 'quantity' AS INT), 0), NULL) AS quantity,
           if(json_type(element, '$.special_instructions') = 'VARCHAR',
              element ->> 'special_instructions', NULL) AS special_instructions
    FROM elements
)
SELECT request_id, line_no, id AS menu_item_id, quantity, special_instructions, price AS unit_price,
       (quantity * price::DECIMAL(20, 2))::DECIMAL(30, 2) AS line_total,
       if(count(line_total) OVER basket = count(*) OVER basket, sum(line_total) OVER basket, NULL)::DECIMAL(30, 2)
           AS basket_total
FROM lines LEFT JOIN menu_items USING (id, restaurant_id)
WINDOW basket AS (PARTITION BY request_id)
