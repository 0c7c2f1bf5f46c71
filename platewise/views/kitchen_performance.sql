-- Each kitchen credited with the daily work of its site.
-- uses: site_workload
WITH kitchens AS (
    SELECT restaurant_id, kitchen.id AS kitchen_id, max(kitchen.capacity) AS capacity
    FROM (SELECT id AS restaurant_id, unnest(kitchens) AS kitchen FROM restaurants)
    WHERE kitchen.id IS NOT NULL
    GROUP BY ALL
)
SELECT restaurant_id, kitchen_id, restaurant_name, order_date AS operation_date, orders AS total_orders,
       minutes AS avg_preparation_time, 100 * completed / lines AS completion_rate,
       capacity AS kitchen_capacity, lines / nullif(capacity, 0) AS capacity_utilization
FROM kitchens JOIN site_workload USING (restaurant_id)
