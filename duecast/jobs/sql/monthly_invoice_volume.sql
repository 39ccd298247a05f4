-- uses: monthly_model_inputs
WITH dated(basis, day) AS (
    SELECT 'raw_invoice_month', invoice_date FROM invoices
    UNION ALL SELECT 'raw_due_month', due_date FROM invoices
    UNION ALL SELECT 'invoice_month', invoice_month FROM monthly_model_inputs
    UNION ALL SELECT 'due_month', due_month FROM monthly_model_inputs
    UNION ALL SELECT 'forecast_month', forecast_month FROM monthly_model_inputs
)
SELECT basis, date_trunc('month', day)::DATE AS month_start, count(*) AS invoices
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
