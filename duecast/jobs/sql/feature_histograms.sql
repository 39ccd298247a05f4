-- uses: monthly_model_inputs
WITH observations AS (
    SELECT column_name, value, 14 AS bins
    FROM (
        UNPIVOT monthly_model_inputs ON month_due, due_per_month, collected_per_month INTO NAME column_name VALUE value
    )
)
SELECT * FROM {{equal_width_bins}}
