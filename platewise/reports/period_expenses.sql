-- The spending of each requested period.
-- uses: requested_periods, booked_expenses
SELECT site AS restaurant_id, start_date, end_date, sum(amount)::DECIMAL(20, 2) AS total_expenses,
       sum(amount * if(category = 'staff', 1, 0))::DECIMAL(20, 2) AS staff_expenses,
       sum(amount * if(category = 'inventory', 1, 0))::DECIMAL(20, 2) AS inventory_expenses
FROM requested_periods
LEFT JOIN booked_expenses ON restaurant_id = site AND expense_date BETWEEN start_date AND end_date
GROUP BY 1, 2, 3
