-- uses: training_forecasts
WITH forecasts AS (SELECT *, struct_pack(method, split) AS part FROM training_forecasts)
SELECT part.method, part.split, * EXCLUDE (part) FROM {{cash_buckets}}
