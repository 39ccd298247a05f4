-- The month-grain ledger before implausible collections are dropped.
-- uses: clean_invoices_monthly, payment_levels
WITH month_ends AS (
    SELECT l.*, c.transaction_month FROM payment_levels l JOIN complete_payments c USING (payment_seq)
    WHERE level <= 1
    QUALIFY row_number() OVER (PARTITION BY l.invoice_id, transaction_month ORDER BY payment_number DESC) = 1
), kept AS (
    SELECT invoice_id, level, min(transaction_month) AS transaction_month FROM month_ends GROUP BY ALL
)
SELECT invoice_id, transaction_month, company_id, status, invoice_month, due_month, cleared_month,
    coalesce(level, 0) AS amount_pmt_pct_cum, (level = 1) IS TRUE AS collected,
    if(level = 1, transaction_month, NULL) AS collected_month
FROM clean_invoices_monthly LEFT JOIN kept USING (invoice_id)
