-- What each known site cooked on each day.
-- uses: worked_lines
SELECT restaurant_id, site.name AS restaurant_name, order_date, count(DISTINCT order_id) AS orders,
       count(*) AS lines, count(*) FILTER (line.status = 'completed') AS completed, avg(minutes) AS minutes
FROM worked_lines line JOIN restaurants site ON site.id = restaurant_id
GROUP BY ALL
