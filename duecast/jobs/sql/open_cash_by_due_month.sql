-- uses: open_invoice_features
SELECT company_id, month_due, count(*) AS invoices, sum(converted_amount_inv * remaining_inv_pct) AS open_usd
FROM open_invoice_features
GROUP BY ALL
