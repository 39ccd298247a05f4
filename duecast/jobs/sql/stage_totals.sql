-- uses: payment_ledger, training_set, monthly_model_inputs
WITH stages AS (
    SELECT unnest([
        'invoices', 'invoice_payments', 'clean_invoices', 'clean_payments', 'payment_ledger', 'invoice_outcomes',
        'training_set', 'clean_invoices_monthly', 'monthly_ledger', 'monthly_model_inputs'
    ]) AS stage
), staged(stage, invoice_id, share, weight) AS (
    SELECT 'training_set', invoice_id, inv_pct_of_company_total, inv_company_weight FROM training_set
    UNION ALL SELECT 'monthly_model_inputs', invoice_id, inv_pct_of_company_total, NULL FROM monthly_model_inputs
    UNION ALL SELECT 'invoices', id, NULL, NULL FROM invoices
    UNION ALL SELECT 'invoice_payments', invoice_id, NULL, NULL FROM invoice_payments
    UNION ALL SELECT 'clean_invoices', invoice_id, NULL, NULL FROM clean_invoices
    UNION ALL SELECT 'clean_payments', invoice_id, NULL, NULL FROM clean_payments
    UNION ALL SELECT 'payment_ledger', invoice_id, NULL, NULL FROM payment_ledger
    UNION ALL SELECT 'invoice_outcomes', invoice_id, NULL, NULL FROM invoice_outcomes
    UNION ALL SELECT 'clean_invoices_monthly', invoice_id, NULL, NULL FROM clean_invoices_monthly
    UNION ALL SELECT 'monthly_ledger', invoice_id, NULL, NULL FROM monthly_ledger
)
SELECT s.stage, count(r.stage) AS row_count, count(DISTINCT invoice_id) AS invoices,
    sum(share) AS share_sum, sum(weight) AS weight_sum
FROM stages s LEFT JOIN staged r ON r.stage = s.stage
GROUP BY s.stage
