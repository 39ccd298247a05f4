-- uses: monthly_model_inputs
WITH currencies AS (
    SELECT currency, count(*) AS invoices, avg(collected_per_month) AS mean_collected_per_month,
        if(stddev_samp(collected_per_month) < 1e-9, 0, stddev_samp(collected_per_month)) AS std_collected_per_month,
        (count(*) - count(collected_month)) / count(*) AS share_uncollected
    FROM monthly_model_inputs
    GROUP BY currency
)
SELECT *, rank() OVER (ORDER BY share_uncollected DESC)::INT AS risk_rank FROM currencies
