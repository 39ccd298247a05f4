WITH counts(relation, entity, distinct_values) AS (
    SELECT 'companies_per_customer', customer_id, count(DISTINCT company_id) FROM invoices GROUP BY customer_id
    UNION ALL
    SELECT 'currencies_per_customer', customer_id, count(DISTINCT currency) FROM invoices GROUP BY customer_id
    UNION ALL
    SELECT 'companies_per_account', account_id, count(DISTINCT company_id) FROM invoices GROUP BY account_id
)
SELECT relation, distinct_values, count(*) AS entities FROM counts WHERE entity IS NOT NULL GROUP BY ALL
