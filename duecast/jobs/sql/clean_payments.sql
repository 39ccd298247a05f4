-- uses: screened_payments
SELECT payment_seq, invoice_id, company_id, transaction_date, amount, root_exchange_rate_value, converted_amount
FROM screened_payments
WHERE verdict = 'accepted'
