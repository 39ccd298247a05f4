-- uses: training_set
WITH saved AS (FROM model_versions WHERE linear_model IS NOT NULL),
unscored AS (FROM training_set JOIN saved ON split = 'test'),
forecasts AS (SELECT *, version_id AS part FROM {{linear_scores}})
SELECT version_id, if(isfinite(monthly_mape_test), monthly_mape_test, NULL) AS recorded_error,
    left_error AS current_error,
    (SELECT count(*) FROM forecasts f WHERE f.version_id = v.version_id) AS test_rows,
    (SELECT count(*) FROM forecasts f WHERE f.version_id = v.version_id AND predicted_month IS NULL) AS undated_rows
FROM saved v LEFT JOIN {{cash_errors}} e ON e.part = v.version_id
