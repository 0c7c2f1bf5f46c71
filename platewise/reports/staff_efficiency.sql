-- The speed score of each requested employee and day: one point more for each limit that the mean keeps.
-- uses: worked_lines
WITH shifts AS (
    SELECT staff_id, start_date AS work_date, count(DISTINCT order_id) AS orders_processed,
           sum(micros) AS spent, nullif(count(micros), 0)::HUGEINT * 60000000 AS unit
    FROM (SELECT DISTINCT staff_id, start_date FROM requests WHERE kind = 'efficiency')
    LEFT JOIN staff employee ON employee.id = staff_id
    LEFT JOIN restaurants site ON site.id = employee.restaurant_id
    LEFT JOIN worked_lines line ON line.restaurant_id = site.id AND line.created_at::DATE = start_date
    WHERE staff_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT staff_id, work_date, orders_processed,
       (sign(spent) * ((200 * abs(spent) + unit) // (2 * unit)) * 0.01)::DECIMAL(20, 2) AS avg_processing_time,
       (1 + len(list_filter([15, 20, 25, 30], lambda most: spent <= most * unit)))::DECIMAL(5, 2) AS efficiency_score
FROM shifts
