-- Features and company shares of dated_invoices, which are end states with a forecast_month.
SELECT invoice_id, company_id, customer_id, currency, invoice_month, due_month, forecast_month,
    months_allowed, amount_inv,
    converted_amount_inv / sum(converted_amount_inv) OVER (PARTITION BY company_id) AS inv_pct_of_company_total,
    1 - coalesce((
        SELECT max(l.amount_pmt_pct_cum) FROM monthly_ledger l
        WHERE l.invoice_id = i.invoice_id AND l.transaction_month < i.forecast_month
    ), 0) AS prior_remaining_inv_pct,
    (1 + datediff('month', invoice_month, forecast_month))::INT AS months_open,
    (1 + datediff('month', forecast_month, due_month))::INT AS month_due,
    1::DOUBLE / greatest(month_due, 1) AS due_per_month
FROM dated_invoices i
