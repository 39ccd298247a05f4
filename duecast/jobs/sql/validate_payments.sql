-- uses: finite_payments
WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(invoice_id) AS missing_invoice_id,
        count(*) - count(transaction_date) AS missing_transaction_date,
        count(*) - count(root_exchange_rate_value) AS missing_rate,
        count(*) FILTER (root_exchange_rate_value <= 0) AS rate_not_positive,
        count(*) FILTER (amount <= 0) AS amount_not_positive,
        count(*) FILTER ((amount IS NULL) <> (converted_amount IS NULL)) AS converted_mismatch
    FROM finite_payments
)
SELECT check_name, violations, rows_checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
