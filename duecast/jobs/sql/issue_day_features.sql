-- uses: payment_ledger
WITH dated_ledger AS (SELECT *, invoice_date AS forecast_date FROM payment_ledger)
SELECT * EXCLUDE (customer_id, converted_amount_inv) FROM {{features_as_of}}
