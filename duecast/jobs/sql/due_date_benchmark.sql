-- uses: due_date_buckets
SELECT (SELECT count(*) FROM latest_model_inputs) AS invoices, count(*) AS month_count,
    sum(b.predicted_share) AS predicted_share, sum(b.actual_share) AS actual_share,
    sum(abs(b.actual_share - b.predicted_share)) / sum(b.predicted_share) AS benchmark_error
FROM due_date_buckets b
WHERE b.predicted_share IS NOT NULL AND b.actual_share IS NOT NULL
