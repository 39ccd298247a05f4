-- uses: monthly_model_inputs
WITH scoped AS (
    SELECT 'all' AS scope, * FROM monthly_model_inputs
    UNION ALL
    SELECT 'major', * FROM monthly_model_inputs WHERE currency IN ('USD', 'EUR', 'GBP')
), established AS (
    SELECT scope, customer_id, count(*) AS invoices, (count(*) - count(collected_month)) / count(*) AS share_uncollected
    FROM scoped
    GROUP BY scope, customer_id
    HAVING count(*) >= 30
)
SELECT *, rank() OVER (PARTITION BY scope ORDER BY share_uncollected DESC) AS risk_rank FROM established
