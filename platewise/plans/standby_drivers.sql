-- The three closest available drivers to each site.
-- uses: driver_distances
WITH closest AS (
    SELECT *, (row_number() OVER (PARTITION BY restaurant_id ORDER BY distance_m, driver_id))::INT AS driver_rank
    FROM driver_distances QUALIFY driver_rank <= 3
)
SELECT id AS restaurant_id, driver_rank, driver_id, distance_m FROM restaurants LEFT JOIN closest ON restaurant_id = id
