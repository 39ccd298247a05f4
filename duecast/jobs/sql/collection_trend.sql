-- uses: monthly_model_inputs
SELECT due_month, count(*) AS invoices, avg(collected_per_month) AS mean_collected_per_month,
    avg(due_per_month) AS mean_due_per_month, avg((collected_month IS NULL)::INT) AS share_uncollected
FROM monthly_model_inputs
GROUP BY due_month
