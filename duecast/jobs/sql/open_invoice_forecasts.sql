-- Scored open invoices with the balance that was scored.
-- uses: score_open_invoices
SELECT invoice_id, s.company_id, s.forecast_date, remaining_inv_pct, version_id, prediction, predicted_month
FROM score_open_invoices s JOIN open_invoice_features USING (invoice_id)
