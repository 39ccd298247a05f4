-- uses: cash_due_vs_paid
SELECT count(*) AS month_count, avg(pct_unpaid) AS mean_pct_unpaid, avg(abs(pct_unpaid)) AS mean_abs_pct_unpaid,
    avg(unpaid) AS mean_unpaid, avg(abs(unpaid)) AS mean_abs_unpaid
FROM cash_due_vs_paid
