-- uses: screened_payments, invoice_rule_matches, outcome_rule_matches
WITH rule_sets(step_type, dataset, names) AS (
    VALUES ('Filtering', 'payments', ['paid on or after 2021-05-01']),
        ('Pre-processing', 'payments', ['no amount']),
        ('Pre-processing', 'invoices', [
            'no due date', 'due before issue', 'term above 3 months', 'due earlier than 2011-10-01',
            'implausible rate on a dollar invoice', 'cleared before issue', 'took more than 12 months to clear'
        ]),
        ('Filtering', 'preprocessed invoices', [
            'collected before issue', 'collected but not marked as cleared', 'cleared before collection',
            'issued outside the span of collections', 'currency too rare to learn from'
        ])
), steps AS (
    SELECT step_type, dataset, generate_subscripts(names, 1)::INT AS step_num, unnest(names) AS rule_name
    FROM rule_sets
), marked(step_type, dataset, matches) AS (
    SELECT 'Filtering', 'payments', [(transaction_date >= DATE '2021-05-01') IS TRUE] FROM invoice_payments
    UNION ALL
    SELECT 'Pre-processing', 'payments', [amount IS NULL] FROM screened_payments
    WHERE verdict IN ('accepted', 'missing_amount') AND transaction_date < DATE '2021-05-01'
    UNION ALL
    SELECT 'Pre-processing', 'invoices', matches FROM invoice_rule_matches
    UNION ALL
    SELECT 'Filtering', 'preprocessed invoices', matches FROM outcome_rule_matches
)
SELECT step_type, dataset, step_num, rule_name,
    avg(matches[step_num]::INT) AS share_of_unfiltered,
    count(*) FILTER (NOT list_contains(matches[:step_num - 1], true)) AS rows_applied_to,
    avg(matches[step_num]::INT) FILTER (NOT list_contains(matches[:step_num - 1], true)) AS share_filtered_at_step
FROM steps LEFT JOIN marked USING (step_type, dataset)
GROUP BY step_type, dataset, step_num, rule_name
