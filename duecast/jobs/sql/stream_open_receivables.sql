-- uses: upsert_invoices
WITH invoices AS (FROM upsert_invoices)
SELECT company_id, count(*) AS open_invoices, sum(converted_amount_inv) AS face_usd, min(due_date) AS earliest_due_date
FROM {{clean_invoices}}
WHERE status = 'OPEN'
GROUP BY company_id
