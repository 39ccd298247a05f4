-- uses: clean_invoices, payment_levels
WITH day_ends AS (
    SELECT * FROM payment_levels WHERE level <= 1
    QUALIFY row_number() OVER (PARTITION BY invoice_id, transaction_date ORDER BY payment_number DESC) = 1
), kept AS (
    SELECT * FROM day_ends QUALIFY row_number() OVER (PARTITION BY invoice_id, level ORDER BY payment_number) = 1
), horizon AS (
    SELECT max(transaction_date) FROM payment_levels SEMI JOIN clean_invoices USING (invoice_id)
)
SELECT i.invoice_id, coalesce(p.transaction_date, (FROM horizon)) AS transaction_date, p.payment_seq,
    i.company_id, i.customer_id, i.status, i.currency, i.invoice_date, i.due_date, i.cleared_date,
    i.months_allowed, i.amount_inv, i.converted_amount_inv, p.amount AS amount_pmt, p.fraction AS amount_pmt_pct,
    coalesce(p.level, 0) AS amount_pmt_pct_cum, least(i.cleared_date, (FROM horizon)) AS final_date_open
FROM clean_invoices i LEFT JOIN kept p USING (invoice_id)
