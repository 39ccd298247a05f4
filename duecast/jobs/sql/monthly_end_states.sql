-- Each invoice of the month-grain ledger with its highest level.
-- uses: monthly_ledger
SELECT i.*, l.amount_pmt_pct_cum AS level, l.collected, l.collected_month
FROM monthly_ledger l JOIN clean_invoices_monthly i USING (invoice_id)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY l.amount_pmt_pct_cum DESC) = 1
