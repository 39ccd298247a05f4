-- uses: open_invoice_features, chosen_version
WITH unscored AS (FROM open_invoice_features JOIN chosen_version ON true)
SELECT invoice_id, company_id, forecast_date, version_id, prediction, predicted_month FROM {{linear_scores}}
