-- The days on which a site's revenue is far from that of the same weekday in the eight weeks before.
-- uses: revenue_trend
SELECT day.restaurant_id, day.order_date, day.revenue, avg(earlier.revenue) AS expected_revenue,
       (day.revenue - expected_revenue) / greatest(stddev_samp(earlier.revenue), abs(expected_revenue) / 10)
           AS deviations,
       if(deviations > 0, 'spike', 'slump') AS direction
FROM revenue_trend day JOIN revenue_trend earlier USING (restaurant_id)
WHERE day.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (earlier.revenue > 0) >= 4 AND round(abs(deviations), 6) >= 4
