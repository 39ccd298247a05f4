-- uses: payment_ledger, open_invoice_months, chosen_version
WITH dated_ledger AS (
    SELECT payment_ledger.*, month_start AS forecast_date FROM payment_ledger JOIN open_invoice_months USING (invoice_id)
), collections AS (
    SELECT invoice_id, transaction_date AS collected_date FROM payment_ledger WHERE amount_pmt_pct_cum = 1
), unscored AS (
    FROM {{features_as_of}} LEFT JOIN collections USING (invoice_id) JOIN chosen_version ON true
)
SELECT invoice_id, forecast_date, company_id, months_allowed, months_open, month_due, due_per_month, remaining_inv_pct,
    converted_amount_inv * remaining_inv_pct AS remaining_usd, version_id, prediction, predicted_month,
    (datediff('month', forecast_date, collected_date) + 1)::INT AS actual_month
FROM {{linear_scores}}
