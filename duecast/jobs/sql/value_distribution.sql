WITH measured(measure, value_text) AS (
    SELECT 'status', status FROM invoices
    UNION ALL SELECT 'months_allowed', datediff('month', invoice_date, due_date)::VARCHAR FROM invoices
    UNION ALL SELECT 'months_to_clear', datediff('month', invoice_date, cleared_date)::VARCHAR FROM invoices
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, value_text NULLS LAST)::INT AS position,
    value_text, count(*) AS invoices, count(*) / (SELECT count(*) FROM invoices) AS invoice_share
FROM measured
GROUP BY measure, value_text
QUALIFY measure <> 'months_to_clear' OR position <= 20
