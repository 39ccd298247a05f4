SELECT sort_column, version_id, sort_value, if(isfinite(test_metric.r2), test_metric.r2, NULL) AS test_r2,
    response_column
FROM (UNPIVOT model_versions ON COLUMNS('^monthly_mape_') INTO NAME sort_column VALUE sort_value)
WHERE linear_model IS NOT NULL AND isfinite(sort_value)
QUALIFY row_number() OVER (PARTITION BY sort_column ORDER BY sort_value, test_r2 DESC NULLS LAST, version_id) = 1
