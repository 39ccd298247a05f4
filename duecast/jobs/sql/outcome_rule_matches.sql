-- Sampled invoices with a flag per outcome rule.
-- uses: forecast_month_sample, clean_invoices
SELECT i.*, s.collected_date, s.final_date_open, s.forecast_date, [
    (s.collected_date < i.invoice_date) IS TRUE,
    s.collected_date IS NOT NULL AND i.status <> 'CLEARED',
    (i.cleared_date < s.collected_date) IS TRUE,
    (i.invoice_date < min(s.collected_date) OVER () OR i.invoice_date > max(s.collected_date) OVER ()) IS TRUE,
    i.currency = 'NZD'
] AS matches
FROM forecast_month_sample s JOIN clean_invoices i USING (invoice_id)
