-- Every payment with its verdict.
-- uses: finite_invoices, finite_payments
SELECT p.*, CASE
    WHEN p.invoice_id IS NULL OR p.transaction_date IS NULL OR (p.root_exchange_rate_value > 0) IS NOT TRUE
        OR p.amount <= 0 OR (p.amount IS NULL) <> (p.converted_amount IS NULL) THEN 'invalid'
    WHEN i.id IS NULL THEN 'orphan'
    WHEN p.amount > i.amount_inv OR p.company_id <> i.company_id THEN 'conflict'
    WHEN p.amount IS NULL THEN 'missing_amount'
    ELSE 'accepted'
END AS verdict
FROM finite_payments p LEFT JOIN finite_invoices i ON i.id = p.invoice_id
