-- Each order request with its size, its value and the first reason to reject it.
-- uses: distinct_requests, price_baskets
SELECT request_id, requested_at, restaurant_id, coalesce(elements, 0) AS line_count, coalesce(worth, 0) AS amount,
       CASE WHEN payload IS NOT NULL AND json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_basket'
            WHEN priced < elements THEN 'unknown_dish'
            WHEN counted < elements THEN 'bad_quantity'
            WHEN abs(worth) >= 100000000 THEN 'too_large'
            WHEN NOT EXISTS (FROM customers WHERE id = customer_id) THEN 'unknown_customer'
            WHEN NOT EXISTS (FROM restaurants WHERE id = restaurant_id) THEN 'unknown_site'
            ELSE 'accepted' END AS outcome
FROM distinct_requests
LEFT JOIN (
    SELECT request_id, count(*) AS elements, count(unit_price) AS priced, count(quantity) AS counted,
           sum(line_total) AS worth
    FROM price_baskets GROUP BY ALL
) USING (request_id)
WHERE kind = 'order'
