SELECT date_trunc('month', transaction_date)::DATE AS transaction_month,
    count(DISTINCT invoice_id) AS invoices_paid, count(*) AS payments
FROM invoice_payments
WHERE transaction_date IS NOT NULL
GROUP BY ALL
