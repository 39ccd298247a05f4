-- uses: finite_payments
SELECT company_id, date_trunc('month', transaction_date)::DATE AS transaction_month, count(*) AS payments,
    count(DISTINCT invoice_id) AS invoices_paid, coalesce(sum(converted_amount), 0) AS paid_usd
FROM finite_payments
WHERE transaction_date IS NOT NULL
GROUP BY ALL
