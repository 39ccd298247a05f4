-- uses: finite_invoices, finite_payments
WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (p.amount > i.amount_inv) AS payment_exceeds_invoice,
        count(*) FILTER (p.company_id <> i.company_id) AS company_mismatch
    FROM finite_invoices i LEFT JOIN finite_payments p ON p.invoice_id = i.id
)
SELECT check_name, violations, rows_checked, violations / nullif(rows_checked, 0) AS violation_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
