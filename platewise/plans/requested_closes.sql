-- The distinct sites and days that requests close.
SELECT DISTINCT restaurant_id, start_date AS business_date
FROM requests WHERE kind = 'close' AND restaurant_id IS NOT NULL AND start_date IS NOT NULL
