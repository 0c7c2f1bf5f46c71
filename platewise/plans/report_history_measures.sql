-- The headline measures of each report request, over the stored rows and the baskets accepted before it.
-- uses: distinct_requests, basket_verdicts, basket_draws, dated_orders, worked_lines, period_measures
WITH asked AS (
    SELECT request_id, restaurant_id, start_date, end_date, requested_at AS generated_at, turn AS moment,
           row_number() OVER (PARTITION BY restaurant_id, start_date, end_date ORDER BY turn) AS version
    FROM distinct_requests
    WHERE kind = 'report' AND restaurant_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
), placed AS (
    SELECT turn, basket.restaurant_id AS site, basket.requested_at::DATE AS order_date, customer_id, amount, line_count
    FROM basket_verdicts basket JOIN distinct_requests USING (request_id) WHERE outcome = 'accepted'
), facts AS (
    SELECT 0 AS turn, restaurant_id AS site, order_date, customer_id, total_amount AS amount FROM dated_orders
    UNION ALL BY NAME
    SELECT 0 AS turn, restaurant_id AS site, order_date, sum(minutes * attempts) AS minutes,
           sum(attempts) FILTER (minutes IS NOT NULL) AS line_count
    FROM (SELECT *, greatest((SELECT count(*) FROM deliveries WHERE order_id = line.order_id), 1) AS attempts
          FROM worked_lines line)
    GROUP BY ALL
    UNION ALL BY NAME
    FROM placed
), sales AS (
    SELECT request_id, sum(amount)::DECIMAL(20, 2) AS revenue, count(amount) AS orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(minutes), 0) / nullif(sum(line_count), 0) AS minutes
    FROM asked LEFT JOIN facts ON site = restaurant_id AND order_date BETWEEN start_date AND end_date AND turn < moment
    GROUP BY ALL
), draws AS (
    SELECT inventory_item_id, turn, units FROM basket_draws JOIN distinct_requests USING (request_id)
), stock AS (
    SELECT request_id, count(*) FILTER (quantity - drawn <= reorder_level) AS low_items
    FROM (SELECT *, (SELECT coalesce(sum(units), 0) FROM draws WHERE inventory_item_id = id AND turn < moment) AS drawn
          FROM asked LEFT JOIN inventory_items USING (restaurant_id))
    GROUP BY ALL
)
SELECT asked.* EXCLUDE (moment), revenue AS total_revenue, orders AS total_orders, customers AS unique_customers,
       avg_rating, minutes AS avg_preparation_time, on_time_delivery_rate, low_items AS low_stock_items, total_expenses,
       100 * (revenue - total_expenses) / nullif(revenue, 0) AS profit_margin
FROM asked JOIN sales USING (request_id) JOIN stock USING (request_id)
JOIN period_measures USING (restaurant_id, start_date, end_date)
