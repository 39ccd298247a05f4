-- uses: monthly_levels
SELECT count(*) AS pairs,
    avg(if(converted_amount > converted_amount_inv, 1, 0)) AS share_above_in_usd,
    avg(if(fraction <= 0.0001::DOUBLE, 1, 0)) AS share_negligible,
    avg(if(level > 1, 1, 0)) AS share_overpaid,
    avg((fraction < 1)::INT) AS share_partial,
    avg(fraction) AS mean_fraction,
    min(fraction) AS min_fraction,
    (SELECT avg(if(collected_month < invoice_month, 1, 0)) FROM monthly_levels) AS share_collected_early
FROM clean_invoices_monthly
LEFT JOIN (FROM payment_levels SEMI JOIN complete_payments USING (payment_seq)) USING (invoice_id)
