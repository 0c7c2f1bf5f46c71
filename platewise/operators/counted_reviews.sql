-- The reviews that are dated and rated, with the site of their order if that is known.
-- uses: latest_reviews
SELECT review.*, head.restaurant_id
FROM latest_reviews review LEFT JOIN food_orders head ON head.id = review.order_id
WHERE review_date IS NOT NULL AND rating BETWEEN 1 AND 5
