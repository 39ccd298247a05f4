-- uses: scored_training_set
WITH labelled AS (
    SELECT split, version_id, prediction AS p, if(predicts_month, month_collected, collected_per_month) AS y,
        inv_company_weight / sum(inv_company_weight) OVER (PARTITION BY split) AS w
    FROM scored_training_set
), centred AS (
    SELECT *, y - sum(w * y) OVER (PARTITION BY split) AS deviation FROM labelled
)
SELECT split, version_id, count(*) AS row_count, sum(w * abs(p - y)) AS mae, sum(w * pow(p - y, 2)) AS mse,
    sqrt(mse) AS rmse, if(min(y) = max(y), NULL, 1 - mse / sum(w * pow(deviation, 2))) AS r2,
    if(min(p) > -1, sqrt(sum(w * pow(ln(1 + if(p > -1, p, 0)) - ln(1 + y), 2))), NULL) AS rmsle
FROM centred
GROUP BY split, version_id
