-- uses: training_forecasts
WITH forecasts AS (
    SELECT *, struct_pack(method, company_id) AS part FROM training_forecasts WHERE split = 'validation'
), errors AS (
    SELECT part.method, part.company_id, * FROM {{cash_errors}}
)
SELECT company_id, invoices, by_date.left_error AS due_date_error, by_model.left_error AS model_error,
    by_date.full_error AS due_date_full_error, by_model.full_error AS model_full_error
FROM (SELECT company_id, count(*) AS invoices FROM training_set WHERE split = 'validation' GROUP BY ALL)
JOIN (FROM errors WHERE method = 'due_date') by_date USING (company_id)
JOIN (FROM errors WHERE method = 'model') by_model USING (company_id)
