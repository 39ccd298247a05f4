-- uses: latest_model_inputs
WITH forecast AS (
    SELECT greatest(month_due, 1)::BIGINT AS month_number, sum(inv_pct_of_company_total) AS predicted_share
    FROM latest_model_inputs
    GROUP BY ALL
), outcome AS (
    SELECT round_even(1 / collected_per_month, 0)::BIGINT AS month_number, sum(inv_pct_of_company_total) AS actual_share
    FROM latest_model_inputs
    WHERE collected_per_month <> 0
    GROUP BY ALL
)
SELECT * FROM forecast FULL JOIN outcome USING (month_number)
