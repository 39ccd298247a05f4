-- uses: monthly_model_inputs
WITH labels AS (
    SELECT COLUMNS('_id$|currency') FROM monthly_model_inputs
), measures AS (
    SELECT * EXCLUDE (invoice_id, company_id, customer_id, currency) REPLACE (
        epoch(invoice_month) / 86400 AS invoice_month, epoch(due_month) / 86400 AS due_month,
        epoch(forecast_month) / 86400 AS forecast_month, epoch(collected_month) / 86400 AS collected_month
    )
    FROM monthly_model_inputs
), counted AS (
    SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM labels
), described AS (
    SELECT [count(COLUMNS(*)), avg(COLUMNS(*)), min(COLUMNS(*)), max(COLUMNS(*))] FROM measures
)
SELECT name AS column_name, value[1] AS populated, value[2] AS distinct_values,
    NULL::DOUBLE AS mean_value, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM (UNPIVOT counted ON COLUMNS(*))
UNION ALL
SELECT name, value[1]::BIGINT, NULL, value[2], value[3], value[4] FROM (UNPIVOT described ON COLUMNS(*))
