-- Minutes by status and kilometres per driver and day.
WITH steps AS (
    SELECT *, lag(status) OVER track AS was, lag(location) OVER track AS origin,
           lag(reported_at, 1, reported_at) OVER track AS since,
           (epoch_us(reported_at) - epoch_us(lag(reported_at) OVER track)) / 6e7 AS minutes
    FROM (SELECT DISTINCT * FROM driver_locations)
    WINDOW track AS (PARTITION BY driver_id ORDER BY reported_at)
), measured AS (
    SELECT *, 2 * 6371.0088 * asin(sqrt(
               pow(sin(radians(location.lat - origin.lat) / 2), 2)
               + cos(radians(origin.lat)) * cos(radians(location.lat))
                 * pow(sin(radians(location.lon - origin.lon) / 2), 2)
           )) AS km
    FROM steps
), days AS (
    SELECT *, unnest(generate_series(since::DATE, reported_at::DATE, INTERVAL 1 DAY))::DATE AS activity_date FROM measured
), shared AS (
    SELECT *, minutes <= 180 AND km / (minutes / 60) <= 150 AS is_journey,
           (least(epoch_us(reported_at), epoch_us(activity_date + 1)) - greatest(epoch_us(since), epoch_us(activity_date)))
               / 6e7 AS part
    FROM days
)
SELECT driver_id, activity_date, count(*) FILTER (activity_date = reported_at::DATE) AS reports,
       sum(if(minutes <= 180 AND was = 'available', part, 0)) AS available_minutes,
       sum(if(minutes <= 180 AND was = 'assigned', part, 0)) AS assigned_minutes,
       sum(if(minutes > 180, part, 0)) AS untracked_minutes,
       coalesce(sum(km * part / minutes) FILTER (is_journey), 0) AS distance_km,
       coalesce(sum(km * part / minutes) FILTER (NOT is_journey), 0) AS untracked_km,
       100 * assigned_minutes / nullif(available_minutes + assigned_minutes, 0) AS busy_percent
FROM shared GROUP BY 1, 2
