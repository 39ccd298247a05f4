-- uses: training_set
SELECT split, column_name, count(*) AS populated, count(DISTINCT value) AS distinct_values,
    NULL::DOUBLE AS mean_value, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM (
    UNPIVOT (SELECT split, COLUMNS('_id$|currency')::VARCHAR FROM training_set)
    ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE value
)
GROUP BY split, column_name
UNION ALL
SELECT split, column_name, count(*), NULL, avg(value), min(value), max(value)
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (invoice_id, company_id, customer_id, currency, forecast_date, collected_date)
        FROM training_set
    )
    ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE value
)
GROUP BY split, column_name
