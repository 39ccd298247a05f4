SELECT count(*) AS invoices, count(*) FILTER (unpaid) AS unpaid_invoices, avg(unpaid::INT) AS unpaid_share
FROM (SELECT NOT EXISTS (FROM invoice_payments p WHERE p.invoice_id = i.id) AS unpaid FROM invoices i)
