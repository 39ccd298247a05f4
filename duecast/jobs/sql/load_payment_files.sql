WITH csv_lines AS (FROM payment_csv_lines)
SELECT file_id, line_no,
    max(as_number) FILTER (name = 'amount') AS amount,
    max(as_number) FILTER (name = 'root_exchange_rate_value') AS root_exchange_rate_value,
    max(as_day) FILTER (name = 'transaction_date') AS transaction_date,
    max(as_text) FILTER (name = 'invoice_id') AS invoice_id,
    max(as_text) FILTER (name = 'company_id') AS company_id,
    max(as_number) FILTER (name = 'converted_amount') AS converted_amount
FROM {{csv_cells}}
GROUP BY file_id, line_no
