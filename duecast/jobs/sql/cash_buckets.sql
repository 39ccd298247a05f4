-- Predicted and actual shares by month for each part of forecasts.
SELECT part, month_number, predicted_share, actual_share
FROM (
    SELECT part, predicted_month AS month_number, sum(inv_pct_of_company_total) AS predicted_share
    FROM forecasts WHERE predicted_month IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT part, month_collected::BIGINT AS month_number, sum(inv_pct_of_company_total) AS actual_share
    FROM forecasts GROUP BY ALL
) USING (part, month_number)
