-- uses: score_open_invoices
WITH totals AS (
    SELECT company_id, predicted_month, count(*) AS invoices,
        sum(converted_amount_inv * remaining_inv_pct) AS expected_usd
    FROM score_open_invoices JOIN open_invoice_features USING (invoice_id, company_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(earlier.expected_usd) FROM totals earlier
    WHERE earlier.company_id = t.company_id AND earlier.predicted_month <= t.predicted_month
) AS cumulative_usd
FROM totals t
