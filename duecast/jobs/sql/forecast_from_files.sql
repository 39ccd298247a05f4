-- uses: load_invoice_files, load_payment_files
WITH invoices AS (
    FROM load_invoice_files QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, line_no) = 1
), invoice_payments AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS payment_seq FROM load_payment_files
)
SELECT * FROM {{open_invoice_forecasts}}
