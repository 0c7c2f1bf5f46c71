-- Ids and e-mail addresses that several rows hold.
-- uses: business_rows
SELECT table_name, column_name, content ->> column_name AS key_value, count(*) AS row_count,
       count(DISTINCT content::VARCHAR) AS distinct_rows
FROM (SELECT *, unnest(['id', 'email']) AS column_name FROM business_rows)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
