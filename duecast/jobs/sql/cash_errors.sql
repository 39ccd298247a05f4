-- The three cash errors for each part of forecasts.
WITH ratios AS (
    SELECT part,
        coalesce(sum(abs(actual_share - predicted_share)), 0) / sum(predicted_share) AS left_error,
        sum(abs(actual_share - predicted_share)) / sum(predicted_share + 0 * actual_share) AS inner_error,
        sum(abs(coalesce(actual_share, 0) - coalesce(predicted_share, 0))) / sum(predicted_share) AS full_error
    FROM {{cash_buckets}}
    GROUP BY part
)
SELECT part, if(left_error < 1e-9, 0, left_error) AS left_error, if(inner_error < 1e-9, 0, inner_error) AS inner_error,
    if(full_error < 1e-9, 0, full_error) AS full_error
FROM ratios
