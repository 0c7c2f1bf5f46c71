-- Each driver's latest report.
SELECT driver_id, location.lon AS lon, location.lat AS lat, status, reported_at,
       status IS NOT DISTINCT FROM 'available' AND lon IS NOT NULL AND lat IS NOT NULL AS is_available
FROM driver_locations
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY reported_at DESC) = 1
