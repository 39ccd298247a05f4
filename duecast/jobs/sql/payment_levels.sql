-- Clean payments of valid invoices with their running level. Folding a list fixes the order of the additions.
-- uses: clean_payments, valid_invoices
SELECT * EXCLUDE (so_far), len(so_far)::INT AS payment_number,
    round_even(list_reduce(so_far, lambda total, part: total + part) * 10000, 0) / 10000 AS level
FROM (
    SELECT p.*, p.amount / i.amount_inv AS fraction,
        list(p.amount / i.amount_inv) OVER (
            PARTITION BY p.invoice_id ORDER BY p.transaction_date, p.payment_seq ROWS UNBOUNDED PRECEDING
        ) AS so_far
    FROM clean_payments p JOIN valid_invoices i ON i.id = p.invoice_id
)
