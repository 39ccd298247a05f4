-- uses: upsert_invoices
WITH invoices AS (FROM upsert_invoices)
SELECT * FROM {{payment_ledger}}
