-- The current version of each review.
-- uses: latest_reviews
SELECT id AS review_id, order_id, rating, comments, review_date, response, response_date, updated_at
FROM latest_reviews
