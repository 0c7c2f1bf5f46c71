-- The distinct, complete periods that report requests ask about.
SELECT DISTINCT restaurant_id AS site, start_date, end_date
FROM requests
WHERE kind = 'report' AND restaurant_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
