-- Each breach of a column rule, once.
-- uses: rule_breaches
SELECT DISTINCT table_name, row_id, column_name, rule FROM rule_breaches
