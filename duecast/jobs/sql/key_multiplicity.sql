WITH sizes(relation, rows_per_key) AS (
    SELECT 'invoices_per_id', count(*) FROM invoices GROUP BY id
    UNION ALL
    SELECT 'payments_per_invoice', count(*) FROM invoice_payments GROUP BY invoice_id
)
SELECT relation, rows_per_key, count(*) AS key_count,
    count(*) / sum(count(*)) OVER (PARTITION BY relation) AS key_share
FROM sizes
GROUP BY relation, rows_per_key
