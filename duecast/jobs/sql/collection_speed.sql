-- uses: monthly_model_inputs
SELECT month_due, count(*) AS invoices, avg(collected_per_month) AS mean_collected_per_month
FROM monthly_model_inputs
GROUP BY month_due
