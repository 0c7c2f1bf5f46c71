-- Ratings and unanswered complaints per site.
-- uses: counted_reviews
SELECT restaurant_id, count(*) AS total_reviews, avg(rating) AS avg_rating,
       100 * avg((rating >= 4)::INT) AS satisfaction_rate, count(*) FILTER (rating <= 2) AS negative_reviews,
       count(*) FILTER (rating <= 2 AND response IS NULL) AS unanswered_negative
FROM counted_reviews
WHERE restaurant_id IS NOT NULL
GROUP BY ALL
