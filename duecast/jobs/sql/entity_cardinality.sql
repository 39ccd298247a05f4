SELECT company_id, count(*) AS invoices,
    count(*) FILTER (status = 'OPEN') AS open_invoices, count(*) FILTER (status = 'CLEARED') AS cleared_invoices,
    count(DISTINCT customer_id) AS customers, count(DISTINCT currency) AS currencies,
    count(DISTINCT account_id) AS accounts
FROM invoices
WHERE company_id IS NOT NULL
GROUP BY company_id
