-- Raw invoices with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(amount_inv), amount_inv, NULL) AS amount_inv,
    if(isfinite(root_exchange_rate_value), root_exchange_rate_value, NULL) AS root_exchange_rate_value
)
FROM invoices
