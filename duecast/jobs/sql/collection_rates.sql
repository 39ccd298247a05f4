-- uses: monthly_end_states
SELECT count(*) AS invoices, avg(collected::INT) AS share_collected,
    count(*) FILTER (status = 'CLEARED') AS cleared_invoices,
    avg(collected::INT) FILTER (status = 'CLEARED') AS cleared_share_collected,
    avg(level) FILTER (status = 'CLEARED') AS cleared_mean_paid
FROM monthly_end_states
