-- uses: score_open_invoices
SELECT predicted_month, count(*) AS invoices FROM score_open_invoices WHERE predicted_month IS NOT NULL GROUP BY ALL
