-- uses: payment_ledger
SELECT payment_seq, invoice_id, transaction_date, amount, payment_number, level AS amount_pmt_pct_cum, CASE
    WHEN level > 1 THEN 'overpayment'
    WHEN EXISTS (
        FROM payment_levels later
        WHERE later.invoice_id = p.invoice_id AND later.transaction_date = p.transaction_date
            AND later.payment_seq > p.payment_seq AND later.level <= 1
    ) THEN 'same_day'
    ELSE 'no_progress'
END AS reason
FROM payment_levels p SEMI JOIN clean_invoices USING (invoice_id) ANTI JOIN payment_ledger USING (payment_seq)
