-- Scheduled hours and wages against sales, per site and weekday.
-- uses: delivered_orders
WITH weeks AS (
    SELECT id AS restaurant_id, unnest(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun']) AS weekday FROM restaurants
), entries AS (
    SELECT restaurant_id, weekday, hourly_rate,
           json_extract(if(json_valid(schedule), schedule, NULL), '$.' || weekday || '.hours') AS entry,
           if(json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(entry AS DOUBLE), NULL) AS hours
    FROM weeks JOIN staff USING (restaurant_id)
), shifts AS (
    SELECT restaurant_id, weekday, count(*) AS people, sum(hours) AS all_hours, sum(hours * hourly_rate) AS wages
    FROM entries WHERE hours > 0 GROUP BY ALL
), sales AS (
    SELECT restaurant_id, lower(strftime(order_date, '%a')) AS weekday,
           sum(total_amount) / count(DISTINCT order_date) AS avg_revenue
    FROM delivered_orders GROUP BY ALL
)
SELECT restaurant_id, weekday, coalesce(people, 0) AS staff_count, coalesce(all_hours, 0) AS scheduled_hours,
       coalesce(wages, 0) AS scheduled_wages, avg_revenue, avg_revenue / all_hours AS revenue_per_staff_hour
FROM weeks LEFT JOIN shifts USING (restaurant_id, weekday) LEFT JOIN sales USING (restaurant_id, weekday)
