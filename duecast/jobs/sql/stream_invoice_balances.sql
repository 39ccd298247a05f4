-- uses: payment_ledger
SELECT invoice_id, payments, amount_pmt_pct_cum, transaction_date AS level_date,
    if(amount_pmt_pct_cum = 1, transaction_date, NULL) AS collected_date,
    converted_amount_inv * (1 - amount_pmt_pct_cum) AS remaining_usd
FROM payment_ledger JOIN (SELECT invoice_id, count(*) AS payments FROM clean_payments GROUP BY ALL) USING (invoice_id)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY transaction_date DESC) = 1
