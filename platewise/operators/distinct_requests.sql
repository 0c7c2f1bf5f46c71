-- Each request once, with its payload as JSON and its turn among all requests.
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
       row_number() OVER (ORDER BY requested_at, request_id) AS turn
FROM (SELECT DISTINCT * FROM requests)
