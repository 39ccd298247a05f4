-- Raw payments with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(amount), amount, NULL) AS amount,
    if(isfinite(root_exchange_rate_value), root_exchange_rate_value, NULL) AS root_exchange_rate_value,
    if(isfinite(converted_amount), converted_amount, NULL) AS converted_amount
)
FROM invoice_payments
