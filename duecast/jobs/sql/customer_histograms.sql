-- uses: customer_averages, customer_risk
WITH observations AS (
    SELECT column_name, value, 50 AS bins
    FROM (UNPIVOT customer_averages ON COLUMNS(* EXCLUDE (customer_id, invoices)) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT if(scope = 'all', 'established', 'established_major') || '_share_uncollected', share_uncollected, 50
    FROM customer_risk
)
SELECT * FROM {{equal_width_bins}}
