-- uses: invoice_rule_matches
SELECT id AS invoice_id, company_id, customer_id, status, currency, invoice_date,
    date_trunc('month', invoice_date)::DATE AS invoice_month, due_date, cleared_date, months_allowed,
    amount_inv, root_exchange_rate_value, amount_inv * root_exchange_rate_value AS converted_amount_inv
FROM invoice_rule_matches
WHERE NOT list_contains(matches, true)
