-- uses: monthly_end_states
WITH dated_invoices AS (
    SELECT *, (SELECT last_month FROM complete_months) AS forecast_month FROM monthly_end_states WHERE status = 'OPEN'
)
SELECT * FROM {{monthly_features_as_of}}
