-- The busiest start of a line per site and day: all lines started by then, less all those finished.
-- uses: worked_lines
WITH lines AS (
    SELECT restaurant_id, created_at, updated_at,
           count(*) OVER (PARTITION BY restaurant_id ORDER BY created_at) AS started,
           count(*) OVER (PARTITION BY restaurant_id ORDER BY updated_at) AS finished
    FROM worked_lines WHERE updated_at > created_at
), loads AS (
    SELECT line.restaurant_id, line.created_at AS moment, line.started - coalesce(done.finished, 0) AS in_progress
    FROM lines line
    ASOF LEFT JOIN lines done ON done.restaurant_id = line.restaurant_id AND line.created_at >= done.updated_at
)
SELECT restaurant_id, moment::DATE AS operation_date, count(*) AS lines_started, max(in_progress) AS peak_lines,
       first(moment ORDER BY in_progress DESC, moment) AS peak_at,
       any_value(list_sum(list_transform(kitchens, lambda kitchen: kitchen.capacity)))::BIGINT AS capacity,
       peak_lines / nullif(capacity, 0) AS peak_utilization
FROM loads JOIN restaurants ON id = restaurant_id
GROUP BY 1, 2
