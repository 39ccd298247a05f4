-- Features of each invoice of dated_ledger, a ledger with a forecast_date.
WITH invoices_then AS (
    SELECT invoice_id, company_id, customer_id, forecast_date, converted_amount_inv, months_allowed,
        least(greatest(datediff('month', invoice_date, forecast_date) + 1, 1), 13)::INT AS months_open,
        least(greatest(datediff('month', forecast_date, due_date) + 1, 1), 13)::INT AS month_due,
        max(transaction_date) FILTER (transaction_date < forecast_date OR amount_pmt_pct_cum = 0) AS prior_date,
        max(amount_pmt_pct_cum) FILTER (transaction_date < forecast_date OR amount_pmt_pct_cum = 0) AS prior_level
    FROM dated_ledger
    GROUP BY ALL
)
SELECT invoice_id, company_id, customer_id, forecast_date, converted_amount_inv,
    prior_date AS prior_transaction_date, prior_level AS prior_pct_cum,
    1 - coalesce(prior_level, 0) AS remaining_inv_pct,
    months_allowed, months_open, month_due, 1::DOUBLE / month_due AS due_per_month
FROM invoices_then
