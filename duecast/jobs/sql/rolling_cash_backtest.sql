-- uses: open_invoice_months
WITH company_cash AS (
    SELECT company_id, month_start, sum(if(due_date <= last_day(month_start), balance, 0)) AS expected,
        sum(collected) AS collected
    FROM open_invoice_months
    WHERE last_day(month_start) < (
        SELECT max(transaction_date) FROM clean_payments SEMI JOIN clean_invoices USING (invoice_id)
    )
    GROUP BY ALL
), totals AS (
    SELECT month_start, count(*) AS companies, sum(expected) AS expected_usd, sum(collected) AS collected_usd,
        sum(abs(collected - expected)) / nullif(sum(expected), 0) AS cash_error
    FROM company_cash
    GROUP BY month_start
)
SELECT * REPLACE (if(cash_error < 1e-9, 0, cash_error) AS cash_error) FROM totals
