-- The latest version of each review.
SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
