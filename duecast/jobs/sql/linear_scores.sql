-- Each row of unscored, which holds features and a version, with its prediction and month.
WITH summed AS (
    SELECT *, response_column IS NOT DISTINCT FROM 'month_collected' AS predicts_month,
        if(isfinite(linear_model.intercept), linear_model.intercept, 0)
        + if(isfinite(linear_model.months_allowed), linear_model.months_allowed, 0) * months_allowed
        + if(isfinite(linear_model.months_open), linear_model.months_open, 0) * months_open
        + if(isfinite(linear_model.remaining_inv_pct), linear_model.remaining_inv_pct, 0) * remaining_inv_pct
        + if(isfinite(linear_model.due_per_month), linear_model.due_per_month, 0) * due_per_month
        + if(isfinite(linear_model.month_due), linear_model.month_due, 0) * month_due AS z
    FROM unscored
), decoded AS (
    SELECT *, if(predicts_month, exp(z), z) AS prediction,
        CASE WHEN predicts_month THEN exp(z) WHEN z > 0 THEN 1 / z END AS months_ahead
    FROM summed
)
SELECT *, CASE
    WHEN months_ahead < 1 THEN 1
    WHEN isfinite(months_ahead) THEN try_cast(round_even(months_ahead, 0) AS BIGINT)
END AS predicted_month
FROM decoded
