-- uses: training_set
SELECT * EXCLUDE (forecast_date, collected_date) REPLACE (
    invoice_id::VARCHAR AS invoice_id, company_id::VARCHAR AS company_id, customer_id::VARCHAR AS customer_id
)
FROM training_set
WHERE split IN ('train', 'test')
