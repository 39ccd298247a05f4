-- The month-grain model inputs in the latest time folds.
-- uses: monthly_model_inputs
WITH ranked AS (
    SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY forecast_month) + (count(*) OVER (PARTITION BY forecast_month) - 1) / 2 AS mean_rank
    FROM monthly_model_inputs
    WHERE due_month >= DATE '2011-10-01'
)
SELECT * FROM ranked WHERE round_even(mean_rank / n * 6, 0) > 4
