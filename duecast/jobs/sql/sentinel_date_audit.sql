SELECT status, cleared_date, count(*) AS invoices,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM invoices
WHERE CASE WHEN status = 'OPEN' THEN cleared_date IS NOT NULL ELSE cleared_date IS NULL END
GROUP BY status, cleared_date
