-- uses: finite_payments
WITH observations AS (
    SELECT column_name, value, 50 AS bins
    FROM (
        UNPIVOT finite_payments ON amount, root_exchange_rate_value, converted_amount INTO NAME column_name VALUE value
    )
)
SELECT * EXCLUDE (density) FROM {{equal_width_bins}}
