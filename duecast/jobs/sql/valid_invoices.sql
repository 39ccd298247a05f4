-- Invoices that have every field that calculations need.
-- uses: finite_invoices
SELECT *, datediff('month', invoice_date, due_date)::INT AS months_allowed
FROM finite_invoices
WHERE id IS NOT NULL AND invoice_date IS NOT NULL AND status IS NOT NULL AND currency IS NOT NULL
    AND company_id IS NOT NULL AND customer_id IS NOT NULL AND amount_inv > 0 AND root_exchange_rate_value > 0
