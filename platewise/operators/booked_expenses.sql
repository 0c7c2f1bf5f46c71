-- Each expense that has an amount and a date, once.
SELECT DISTINCT *, date_trunc('month', expense_date)::DATE AS month
FROM expenses WHERE amount IS NOT NULL AND expense_date IS NOT NULL
