-- uses: monthly_model_inputs
-- Fractions are added as integers, and the total is rounded once, on its way through text.
SELECT customer_id, count(*) AS invoices,
    avg(months_allowed) AS mean_months_allowed,
    avg(amount_inv) AS mean_amount_inv,
    sum((inv_pct_of_company_total * 2 ** 62)::BIGINT)::VARCHAR::DOUBLE / 2 ** 62 / count(*)
        AS mean_inv_pct_of_company_total,
    sum((prior_remaining_inv_pct * 2 ** 62)::BIGINT)::VARCHAR::DOUBLE / 2 ** 62 / count(*)
        AS mean_prior_remaining_inv_pct,
    sum((final_remaining_inv_pct * 2 ** 62)::BIGINT)::VARCHAR::DOUBLE / 2 ** 62 / count(*)
        AS mean_final_remaining_inv_pct,
    avg(months_open) AS mean_months_open,
    avg(month_due) AS mean_month_due,
    sum((due_per_month * 2 ** 62)::BIGINT)::VARCHAR::DOUBLE / 2 ** 62 / count(*)
        AS mean_due_per_month,
    avg(months_to_final_state) AS mean_months_to_final_state,
    sum((collected_per_month * 2 ** 62)::BIGINT)::VARCHAR::DOUBLE / 2 ** 62 / count(*)
        AS mean_collected_per_month,
    avg((collected_month IS NULL)::INT) AS share_uncollected
FROM monthly_model_inputs
GROUP BY customer_id
