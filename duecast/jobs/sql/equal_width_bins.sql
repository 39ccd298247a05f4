-- Histograms of observations, a table of column_name, value and the number of bins.
WITH ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high, count(*) AS size,
        if(high = low, 1, any_value(bins)) AS used, (high - low) / used AS width
    FROM observations
    GROUP BY column_name
), counts AS (
    SELECT column_name, if(high = low, 0, least(floor((value - low) / (high - low) * bins), bins - 1)) AS bin,
        count(*) AS found
    FROM observations JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    coalesce(found, 0) AS row_count, row_count / nullif(size * width, 0) AS density
FROM (SELECT *, unnest(range(used)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
