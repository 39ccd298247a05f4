-- uses: finite_payments
SELECT count(*) AS payments_compared, max(gap) AS max_gap,
    first(payment_seq ORDER BY gap DESC, payment_seq) AS worst_payment_seq
FROM (SELECT payment_seq, abs(amount * root_exchange_rate_value - converted_amount) AS gap FROM finite_payments)
WHERE gap IS NOT NULL
