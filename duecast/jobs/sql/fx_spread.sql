-- uses: clean_invoices_monthly
WITH spreads AS (
    SELECT basis, month_start, min(root_exchange_rate_value) AS min_rate, max(root_exchange_rate_value) AS max_rate,
        max_rate / min_rate AS spread_ratio
    FROM (UNPIVOT clean_invoices_monthly ON invoice_month, cleared_month INTO NAME basis VALUE month_start)
    WHERE currency = 'USD'
    GROUP BY basis, month_start
)
SELECT *, rank() OVER (PARTITION BY basis ORDER BY spread_ratio)::INT AS spread_rank FROM spreads
