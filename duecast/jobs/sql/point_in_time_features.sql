-- uses: invoice_outcomes
WITH dated_ledger AS (
    SELECT l.*, o.forecast_date FROM training_ledger l JOIN invoice_outcomes o USING (invoice_id)
    WHERE o.forecast_date IS NOT NULL
)
SELECT * EXCLUDE (customer_id, converted_amount_inv) FROM {{features_as_of}}
