WITH csv_lines AS (FROM invoice_csv_lines)
SELECT file_id, line_no,
    max(as_text) FILTER (name = 'id') AS id,
    max(as_day) FILTER (name = 'due_date') AS due_date,
    max(as_day) FILTER (name = 'invoice_date') AS invoice_date,
    max(as_text) FILTER (name = 'status') AS status,
    max(as_number) FILTER (name = 'amount_inv') AS amount_inv,
    max(as_text) FILTER (name = 'currency') AS currency,
    max(as_text) FILTER (name = 'company_id') AS company_id,
    max(as_text) FILTER (name = 'customer_id') AS customer_id,
    max(as_text) FILTER (name = 'account_id') AS account_id,
    max(as_day) FILTER (name = 'cleared_date') AS cleared_date,
    max(as_number) FILTER (name = 'root_exchange_rate_value') AS root_exchange_rate_value
FROM {{csv_cells}}
GROUP BY file_id, line_no
