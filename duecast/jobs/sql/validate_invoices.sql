-- uses: finite_invoices
WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(id) AS missing_id,
        count(*) - count(invoice_date) AS missing_invoice_date,
        count(*) - count(status) AS missing_status,
        count(*) - count(amount_inv) AS missing_amount,
        count(*) - count(root_exchange_rate_value) AS missing_rate,
        count(*) - count(currency) AS missing_currency,
        count(*) - count(company_id) AS missing_company,
        count(*) - count(customer_id) AS missing_customer,
        count(*) FILTER (amount_inv <= 0) AS amount_not_positive,
        count(*) FILTER (root_exchange_rate_value <= 0) AS rate_not_positive
    FROM finite_invoices
)
SELECT check_name, violations, rows_checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
