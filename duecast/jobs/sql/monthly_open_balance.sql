-- uses: open_invoice_months
SELECT company_id, month_start, count(*) AS open_invoices, sum(balance) AS open_usd,
    sum(if(due_date < month_start, balance, 0)) AS overdue_usd
FROM open_invoice_months
GROUP BY ALL
