-- uses: screened_payments
SELECT payment_seq, invoice_id, verdict FROM screened_payments
