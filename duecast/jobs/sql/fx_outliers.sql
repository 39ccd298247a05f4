SELECT count(*) AS invoices, avg(rate) AS mean_rate, stddev_samp(rate) AS std_rate, min(rate) AS min_rate,
    quantile_cont(rate, 0.0001) AS low_quantile, median(rate) AS median_rate,
    quantile_cont(rate, 0.9999) AS high_quantile, max(rate) AS max_rate,
    count(*) FILTER (rate < 0.7::DOUBLE) AS below_band, count(*) FILTER (rate > 1.3::DOUBLE) AS above_band
FROM (SELECT root_exchange_rate_value AS rate FROM invoices WHERE currency = 'USD')
WHERE isfinite(rate)
