-- Orders left open for more than a day, per site, status and age.
SELECT restaurant_id, status,
       CASE WHEN days > 30 THEN 'over_30_days' WHEN days > 7 THEN 'over_7_days' ELSE 'over_1_day' END AS age_band,
       count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS open_amount,
       sum(if(payment_status = 'completed', total_amount, 0))::DECIMAL(20, 2) AS paid_amount,
       min(order_time) AS oldest_order_time
FROM (SELECT *, (epoch_us(TIMESTAMPTZ '2024-04-30 03:00:00+00') - epoch_us(order_time)) / 864e8 AS days
      FROM food_orders)
WHERE status NOT IN ('delivered', 'cancelled') AND days > 1
GROUP BY ALL
