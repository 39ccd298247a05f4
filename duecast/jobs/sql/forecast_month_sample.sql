-- uses: training_ledger
WITH ended AS (
    SELECT invoice_id, invoice_date, final_date_open,
        min(transaction_date) FILTER (amount_pmt_pct_cum = 1) AS collected_date
    FROM training_ledger
    GROUP BY ALL
), ranges AS (
    SELECT *, ('0x' || md5('42:' || invoice_id)[1:15])::BIGINT AS ticket,
        date_trunc('month', invoice_date) AS first_month,
        datediff('month', invoice_date, collected_date) + 1 AS to_collection,
        datediff('month', invoice_date, final_date_open) + 1 AS to_end
    FROM ended
)
SELECT invoice_id, invoice_date, collected_date, final_date_open,
    if(to_collection > 0, first_month + to_months(ticket % to_collection), NULL)::DATE AS forecast_date_collected,
    if(to_end > 0, first_month + to_months(ticket % to_end), NULL)::DATE AS forecast_date_uncollected,
    coalesce(forecast_date_collected, forecast_date_uncollected) AS forecast_date
FROM ranges
