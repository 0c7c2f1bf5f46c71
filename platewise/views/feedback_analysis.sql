-- Ratings and reply times per site name and day.
-- uses: counted_reviews
SELECT site.name AS restaurant_name, review_date::DATE AS review_date, count(*) AS total_reviews,
       avg(rating) AS avg_rating, 100 * avg((rating >= 4)::INT) AS satisfaction_rate,
       count(*) FILTER (rating <= 2) AS negative_reviews,
       avg(epoch_us(response_date) - epoch_us(review_date)) FILTER (response IS NOT NULL) / 36e8
           AS avg_response_time_hours
FROM counted_reviews JOIN restaurants site ON site.id = restaurant_id
GROUP BY 1, 2
