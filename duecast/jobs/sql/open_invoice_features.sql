-- uses: payment_ledger
WITH dated_ledger AS (
    FROM (SELECT *, (SELECT max(transaction_date) FROM invoice_payments) AS forecast_date FROM payment_ledger)
    WHERE status = 'OPEN' AND invoice_date <= forecast_date
)
SELECT * FROM {{features_as_of}}
