-- Dispatch requests served one at a time, each taking its site's first choice among the drivers left.
-- uses: distinct_requests, driver_distances
WITH RECURSIVE choices AS (
    SELECT restaurant_id, list(driver_id ORDER BY distance_m, driver_id) AS preferred
    FROM driver_distances GROUP BY ALL
), queue AS (
    SELECT request_id, site.id AS site_id, preferred, row_number() OVER (ORDER BY turn) AS place
    FROM distinct_requests JOIN food_orders head ON head.id = order_id
    JOIN restaurants site ON site.id = head.restaurant_id LEFT JOIN choices ON choices.restaurant_id = site.id
    WHERE kind = 'dispatch' AND site.location.lon + site.location.lat IS NOT NULL
), served AS (
    SELECT 0::BIGINT AS place, NULL::BIGINT AS driver_id, []::BIGINT[] AS earlier
    UNION ALL
    SELECT queue.place, list_filter(preferred, lambda id: NOT list_contains(taken, id))[1], taken
    FROM (SELECT place + 1 AS place, list_append(earlier, driver_id) AS taken FROM served) JOIN queue USING (place)
)
SELECT request_id, order_id,
       CASE WHEN site_id IS NULL THEN 'unknown_order' WHEN served.driver_id IS NULL THEN 'no_driver'
            ELSE 'assigned' END AS outcome,
       served.driver_id, distance_m, if(outcome = 'assigned', requested_at, NULL) AS pickup_time,
       pickup_time + INTERVAL 30 MINUTE AS estimated_delivery_time
FROM distinct_requests LEFT JOIN queue USING (request_id) LEFT JOIN served USING (place)
LEFT JOIN driver_distances trip ON trip.restaurant_id = site_id AND trip.driver_id = served.driver_id
WHERE kind = 'dispatch'
