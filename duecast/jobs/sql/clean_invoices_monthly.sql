-- uses: valid_invoices, complete_months
SELECT id AS invoice_id, company_id, customer_id, status, currency,
    date_trunc('month', invoice_date)::DATE AS invoice_month,
    date_trunc('month', due_date)::DATE AS due_month,
    if(status = 'OPEN', NULL, date_trunc('month', cleared_date))::DATE AS cleared_month,
    least(date_trunc('month', cleared_date)::DATE, (SELECT last_month FROM complete_months)) AS final_month_open,
    months_allowed,
    datediff('month', invoice_date, cleared_date)::INT AS months_to_clear,
    amount_inv, root_exchange_rate_value, amount_inv * root_exchange_rate_value AS converted_amount_inv
FROM valid_invoices
WHERE invoice_date >= (SELECT first_month FROM complete_months) AND months_allowed BETWEEN 0 AND 3
    AND (cleared_date IS NULL OR months_to_clear BETWEEN 0 AND 12)
    AND (currency <> 'USD' OR root_exchange_rate_value BETWEEN 0.7::DOUBLE AND 1.3::DOUBLE)
