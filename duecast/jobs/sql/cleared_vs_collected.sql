-- uses: monthly_end_states
SELECT collected, count(*) AS invoices, avg((status = 'CLEARED')::INT) AS share_cleared,
    avg(months_to_clear) AS mean_months_to_clear,
    avg(months_to_clear::DOUBLE / (months_allowed + 1)) AS mean_periods_to_clear
FROM monthly_end_states
GROUP BY collected
