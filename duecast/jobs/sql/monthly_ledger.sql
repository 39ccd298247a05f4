-- uses: monthly_levels
SELECT * FROM monthly_levels WHERE NOT collected OR collected_month BETWEEN invoice_month AND cleared_month
