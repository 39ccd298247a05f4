-- uses: incremental_ledger, chosen_version
WITH latest AS (
    SELECT greatest(max(transaction_date), (SELECT max(pulled_at)::DATE FROM invoice_updates)) AS forecast_date
    FROM invoice_payments
), dated_ledger AS (
    FROM incremental_ledger JOIN latest ON invoice_date <= forecast_date WHERE status = 'OPEN'
), unscored AS (
    FROM {{features_as_of}} JOIN chosen_version ON true
)
SELECT invoice_id, company_id, forecast_date, months_open, month_due, remaining_inv_pct,
    converted_amount_inv * remaining_inv_pct AS remaining_usd, version_id, prediction, predicted_month
FROM {{linear_scores}}
