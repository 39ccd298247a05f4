-- Clean payments before the latest month among them, with their month.
-- uses: clean_payments
SELECT *, date_trunc('month', transaction_date)::DATE AS transaction_month
FROM clean_payments
WHERE transaction_date < (SELECT date_trunc('month', max(transaction_date)) FROM clean_payments)
