-- uses: monthly_end_states
WITH ranges AS (
    SELECT *, coalesce(collected_month, final_month_open) AS end_month,
        datediff('month', invoice_month, end_month) + 1 AS choices,
        ('0x' || md5('42:' || invoice_id)[1:15])::BIGINT AS ticket
    FROM monthly_end_states
), dated_invoices AS (
    SELECT *, (invoice_month + to_months(ticket % choices))::DATE AS forecast_month FROM ranges WHERE choices > 0
)
SELECT f.*, i.collected_month, 1 - i.level AS final_remaining_inv_pct,
    (1 + datediff('month', i.forecast_month, i.end_month))::INT AS months_to_final_state,
    (f.prior_remaining_inv_pct - final_remaining_inv_pct) / months_to_final_state AS collected_per_month
FROM {{monthly_features_as_of}} f JOIN dated_invoices i USING (invoice_id)
