-- The ledger without the payments of the incomplete last month.
WITH invoice_payments AS (FROM invoice_payments WHERE (transaction_date >= DATE '2021-05-01') IS NOT TRUE)
SELECT * FROM {{payment_ledger}}
