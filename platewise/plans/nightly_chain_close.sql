-- What is recorded for each active site on the day before the snapshot.
-- uses: close_backfill, site_day_takings
SELECT closed.*,
       (SELECT count(*) FROM inventory_items WHERE restaurant_id = closed.restaurant_id AND quantity <= reorder_level)
           AS purchase_orders,
       all_amounts::DECIMAL(20, 2) AS report_revenue
FROM close_backfill closed LEFT JOIN site_day_takings USING (restaurant_id, business_date)
WHERE business_date = DATE '2024-04-29'
