-- Valid invoices with a flag per exclusion rule.
-- uses: valid_invoices
SELECT *, [
    due_date IS NULL,
    (due_date < invoice_date) IS TRUE,
    (months_allowed > 3) IS TRUE,
    (due_date < DATE '2011-10-01') IS TRUE,
    currency = 'USD' AND (root_exchange_rate_value < 0.7::DOUBLE OR root_exchange_rate_value > 1.3::DOUBLE),
    (cleared_date < invoice_date) IS TRUE,
    (datediff('month', invoice_date, cleared_date) > 12) IS TRUE
] AS matches
FROM (SELECT * REPLACE (if(status = 'OPEN', NULL, cleared_date) AS cleared_date) FROM valid_invoices)
