-- One row: the first and last month with complete payments.
-- uses: complete_payments
SELECT min(transaction_month) AS first_month, max(transaction_month) AS last_month FROM complete_payments
