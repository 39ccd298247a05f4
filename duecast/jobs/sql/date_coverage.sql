-- uses: monthly_model_inputs
SELECT (SELECT first_month FROM complete_months) AS first_month,
    (SELECT last_month FROM complete_months) AS last_month,
    count(*) AS invoices,
    avg((due_month > (SELECT last_month FROM complete_months))::INT) AS share_due_after_last,
    count(*) FILTER (due_month < DATE '2011-10-01') AS due_before_cutoff
FROM monthly_model_inputs
