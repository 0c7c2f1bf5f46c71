-- The reviews written in each requested period.
-- uses: requested_periods, counted_reviews
SELECT site AS restaurant_id, start_date, end_date, avg(rating) AS avg_rating,
       100 * avg((rating >= 4)::INT) AS satisfaction_rate
FROM requested_periods
LEFT JOIN counted_reviews ON restaurant_id = site AND review_date::DATE BETWEEN start_date AND end_date
GROUP BY 1, 2, 3
