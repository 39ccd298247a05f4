-- uses: finite_invoices, finite_payments
WITH invoice_cells AS (
    SELECT id::VARCHAR AS id, status, currency, COLUMNS('_id$')::VARCHAR FROM finite_invoices
), payment_cells AS (
    SELECT COLUMNS('_id$')::VARCHAR FROM finite_payments
), invoice_numbers AS (
    SELECT amount_inv, root_exchange_rate_value, epoch(COLUMNS('_date$')) / 86400 FROM finite_invoices
), payment_numbers AS (
    SELECT amount, root_exchange_rate_value, converted_amount, epoch(COLUMNS('_date$')) / 86400 FROM finite_payments
), labels(table_name, column_name, value) AS (
    SELECT 'invoices', * FROM (UNPIVOT invoice_cells ON COLUMNS(*))
    UNION ALL SELECT 'invoice_payments', * FROM (UNPIVOT payment_cells ON COLUMNS(*))
), numbers(table_name, column_name, value) AS (
    SELECT 'invoices', * FROM (UNPIVOT invoice_numbers ON COLUMNS(*))
    UNION ALL SELECT 'invoice_payments', * FROM (UNPIVOT payment_numbers ON COLUMNS(*))
), profiled(table_name, size, column_name) AS (
    SELECT 'invoices', (SELECT count(*) FROM invoices), unnest([
        'id', 'due_date', 'invoice_date', 'status', 'amount_inv', 'currency', 'company_id', 'customer_id',
        'account_id', 'cleared_date', 'root_exchange_rate_value'
    ])
    UNION ALL
    SELECT 'invoice_payments', (SELECT count(*) FROM invoice_payments), unnest([
        'amount', 'root_exchange_rate_value', 'transaction_date', 'invoice_id', 'company_id', 'converted_amount'
    ])
), figures AS (
    SELECT table_name, column_name, sum(copies)::BIGINT AS filled, count(*) AS kinds,
        first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
    FROM (SELECT *, count(*) AS copies FROM labels GROUP BY ALL)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT table_name, column_name, count(*) AS filled, avg(value) AS mean_value, stddev_samp(value) AS deviation,
        min(value) AS min_value, quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles, max(value) AS max_value
    FROM numbers
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(filled, 0) AS populated, populated / nullif(size, 0) AS populated_share,
    if(regexp_matches(column_name, 'id$|status|currency'), coalesce(kinds, 0), NULL) AS distinct_values,
    top_value, top_count, mean_value, if(column_name LIKE '%date', NULL, deviation) AS std_value,
    min_value, quartiles[1] AS q25, quartiles[2] AS q50, quartiles[3] AS q75, max_value
FROM profiled LEFT JOIN figures USING (table_name, column_name)
