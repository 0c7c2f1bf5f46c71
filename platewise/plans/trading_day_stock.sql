-- The stock after baskets and cancellations, and what active sites must reorder.
-- uses: consume_stock, restock_cancellations
SELECT inventory_item_id, item.restaurant_id, item.quantity AS opening_quantity, consumed, returned,
       (item.quantity - consumed + returned)::DECIMAL(20, 2) AS closing_quantity,
       if(closing_quantity <= reorder_level, 'Reorder Required',
          if(5 * closing_quantity <= 6 * reorder_level, 'Low Stock', 'Adequate')) AS stock_status,
       if(closing_quantity <= reorder_level AND site.status = 'active',
          2 * reorder_level - closing_quantity, NULL)::DECIMAL(20, 2) AS reorder_quantity,
       (reorder_quantity * unit_cost)::DECIMAL(31, 4) AS reorder_cost
FROM consume_stock JOIN restock_cancellations USING (inventory_item_id)
JOIN inventory_items item ON item.id = inventory_item_id
LEFT JOIN restaurants site ON site.id = item.restaurant_id
