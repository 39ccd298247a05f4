SELECT invoice_id, count(*) AS payments,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
FROM invoice_payments p ANTI JOIN invoices i ON i.id = p.invoice_id
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
