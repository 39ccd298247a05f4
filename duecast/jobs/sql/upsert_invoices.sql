WITH invoices AS (
    FROM (FROM invoices UNION ALL BY NAME FROM invoice_updates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC NULLS LAST) = 1
)
SELECT * FROM {{finite_invoices}}
