-- uses: point_in_time_features
WITH ranked AS (
    SELECT o.*, f.months_allowed, f.months_open, f.month_due, f.due_per_month, f.remaining_inv_pct,
        o.converted_amount_inv / sum(o.converted_amount_inv) OVER (PARTITION BY o.company_id) AS share,
        count(*) OVER () AS n,
        count(DISTINCT o.company_id) OVER () AS companies,
        rank() OVER (ORDER BY o.forecast_date) + (count(*) OVER (PARTITION BY o.forecast_date) - 1) / 2 AS mean_rank
    FROM point_in_time_features f JOIN invoice_outcomes o USING (invoice_id)
)
SELECT invoice_id, company_id, customer_id, currency, forecast_date, collected_date, amount_inv, converted_amount_inv,
    months_allowed, months_open, month_due, due_per_month, remaining_inv_pct, final_remaining_inv_pct,
    share AS inv_pct_of_company_total,
    share * n / companies AS inv_company_weight,
    (1 + datediff('month', forecast_date, coalesce(collected_date, final_date_open)))::INT AS month_collected,
    (remaining_inv_pct - final_remaining_inv_pct) / month_collected AS collected_per_month,
    round_even(mean_rank / n * 6, 0)::INT AS forecast_date_fold,
    CASE WHEN forecast_date_fold <= 3 THEN 'train' WHEN forecast_date_fold = 4 THEN 'test' ELSE 'validation' END
        AS split
FROM ranked
