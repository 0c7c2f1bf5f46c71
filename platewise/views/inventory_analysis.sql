-- Value, band and days to expiry of the stock at known sites.
SELECT item.id AS inventory_item_id, item.name AS item_name, site.name AS restaurant_name,
       quantity AS current_quantity, reorder_level, unit_cost,
       (quantity::DECIMAL(20, 2) * unit_cost)::DECIMAL(21, 4) AS total_value,
       if(quantity <= reorder_level, 'Reorder Required',
          if(5 * quantity <= 6 * reorder_level, 'Low Stock', 'Adequate')) AS stock_status,
       last_restock_date, expiry_date, (expiry_date - DATE '2024-04-30') - 3 / 24 AS days_until_expiry
FROM inventory_items item JOIN restaurants site ON site.id = restaurant_id
