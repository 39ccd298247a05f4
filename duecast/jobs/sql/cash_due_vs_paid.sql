-- uses: monthly_end_states
WITH due AS (
    SELECT due_month AS month_start, sum(converted_amount_inv) AS amount_due_usd FROM monthly_end_states GROUP BY ALL
), paid AS (
    SELECT transaction_month AS month_start, sum(converted_amount) AS amount_paid_usd
    FROM complete_payments
    GROUP BY ALL
)
SELECT *,
    if(abs(amount_due_usd - amount_paid_usd) < 1e-6, 0, amount_due_usd - amount_paid_usd) AS unpaid,
    if(abs(amount_due_usd - amount_paid_usd) < 1e-6, 0, 1 - amount_paid_usd / amount_due_usd) AS pct_unpaid
FROM due JOIN paid USING (month_start)
WHERE month_start < (SELECT last_month FROM complete_months)
