-- One row per invoice and month in which it was open, with its opening balance and the cash collected.
-- uses: payment_ledger
WITH ended AS (
    SELECT invoice_id, company_id, invoice_date, due_date, converted_amount_inv,
        least(any_value(final_date_open), min(transaction_date) FILTER (amount_pmt_pct_cum = 1)) AS end_date
    FROM payment_ledger
    GROUP BY ALL
), open_months AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', invoice_date)::TIMESTAMP, date_trunc('month', end_date)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM ended
), levels AS (
    SELECT m.*, max(if(transaction_date < month_start, amount_pmt_pct_cum, 0)) AS opening,
        max(if(transaction_date <= last_day(month_start), amount_pmt_pct_cum, 0)) AS closing
    FROM open_months m JOIN payment_ledger USING (invoice_id)
    GROUP BY ALL
)
SELECT invoice_id, company_id, month_start, due_date, converted_amount_inv * (1 - opening) AS balance,
    converted_amount_inv * (closing - opening) AS collected
FROM levels
