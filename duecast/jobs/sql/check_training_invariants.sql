-- uses: training_set
WITH checks(check_name, observed, expected) AS (
    SELECT 'one_row_per_invoice', count(DISTINCT invoice_id)::DOUBLE, count(*)::DOUBLE FROM training_set
    UNION ALL
    SELECT 'none_lost', count(*), (SELECT count(*) FROM invoice_outcomes) FROM training_set
    UNION ALL
    SELECT 'forecast_in_range', count(*) FILTER (forecast_date >= invoice_month), count(*)
    FROM training_set JOIN clean_invoices USING (invoice_id)
    UNION ALL
    SELECT 'labelled', count(collected_per_month), count(*) FROM training_set
    UNION ALL
    SELECT 'shares_sum', coalesce(sum(inv_pct_of_company_total), 0), count(DISTINCT company_id) FROM training_set
    UNION ALL
    SELECT 'weights_sum', coalesce(sum(inv_company_weight), 0), count(*) FROM training_set
    UNION ALL
    SELECT 'open_uncollected', count(*) - count(collected_date), count(*) FROM invoice_outcomes WHERE status = 'OPEN'
    UNION ALL
    SELECT 'one_collected_date', count(*), (SELECT count(collected_date) FROM forecast_month_sample)
    FROM training_ledger WHERE amount_pmt_pct_cum = 1
    UNION ALL
    SELECT 'first_draw', epoch(min(forecast_date_collected)) / 86400, epoch(min(forecast_date_uncollected)) / 86400
    FROM forecast_month_sample
    UNION ALL
    SELECT 'last_draw', epoch(max(forecast_date_collected)) / 86400, epoch(max(forecast_date_uncollected)) / 86400
    FROM forecast_month_sample
)
SELECT *, (abs(observed - expected) < 0.01) IS TRUE AS passed FROM checks
