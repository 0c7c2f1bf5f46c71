-- Finished deliveries per site and distance band.
WITH addressed AS (
    SELECT trip.*, restaurant_id, site.location AS origin,
           regexp_extract(if(json_valid(delivery_address), delivery_address, NULL) ->> 'location',
                          '^POINT\((\S+) (\S+)\)$', ['lon', 'lat']) AS written,
           try_cast(written['lon'] AS DOUBLE) AS lon, try_cast(written['lat'] AS DOUBLE) AS lat
    FROM deliveries trip JOIN food_orders head ON head.id = order_id
    LEFT JOIN restaurants site ON site.id = restaurant_id
    WHERE trip.status IN ('delivered', 'failed')
), measured AS (
    SELECT *, status = 'delivered' AS arrived,
           2 * 6371.0088 * asin(sqrt(
               pow(sin(radians(lat - origin.lat) / 2), 2)
               + cos(radians(origin.lat)) * cos(radians(lat)) * pow(sin(radians(lon - origin.lon) / 2), 2)
           )) AS km
    FROM addressed
)
SELECT restaurant_id,
       CASE WHEN km <= 2 THEN 'up_to_2' WHEN km <= 5 THEN 'up_to_5' WHEN km <= 10 THEN 'up_to_10'
            WHEN km > 10 THEN 'over_10' ELSE 'unknown' END AS distance_band,
       count(*) FILTER (arrived) AS delivered_count, count(*) FILTER (NOT arrived) AS failed_count, avg(km) AS avg_km,
       avg((epoch_us(actual_delivery_time) - epoch_us(pickup_time)) / 6e7) FILTER (arrived) AS avg_minutes,
       100 * count(*) FILTER (arrived AND actual_delivery_time <= estimated_delivery_time)
           / nullif(delivered_count, 0) AS on_time_rate
FROM measured GROUP BY 1, 2
