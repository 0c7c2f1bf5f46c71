-- The closest available driver to each site.
-- uses: driver_distances
SELECT id AS restaurant_id, driver_id, distance_m
FROM restaurants LEFT JOIN driver_distances ON restaurant_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, driver_id) = 1
