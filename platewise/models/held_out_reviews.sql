-- The reviews that are judged by their text, and whether they were satisfied.
-- uses: counted_reviews
SELECT id AS review_id, rating >= 4 AS satisfied
FROM counted_reviews WHERE comments <> '' AND review_date >= TIMESTAMPTZ '2024-04-01'
