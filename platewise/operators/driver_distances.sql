-- The metres from every located site to every available driver.
-- uses: stream_driver_positions
SELECT site.id AS restaurant_id, driver_id,
       2 * 6371008.8 * asin(sqrt(least(1,
           pow(sin(radians(lat - site.location.lat) / 2), 2)
           + cos(radians(site.location.lat)) * cos(radians(lat)) * pow(sin(radians(lon - site.location.lon) / 2), 2)
       ))) AS distance_m
FROM restaurants site JOIN stream_driver_positions ON is_available
WHERE site.location.lon + site.location.lat IS NOT NULL
