-- The registry row that scoring uses, if there is one.
-- uses: best_model_version
SELECT * FROM model_versions
WHERE version_id = (SELECT version_id FROM best_model_version WHERE sort_column = 'monthly_mape_test')
