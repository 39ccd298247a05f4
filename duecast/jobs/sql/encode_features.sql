-- uses: training_set
WITH listed AS (
    SELECT *, (SELECT list(DISTINCT currency ORDER BY currency) FROM training_set WHERE split = 'train') AS categories
    FROM training_set
)
SELECT invoice_id, split,
    list_concat(
        [months_allowed, amount_inv, inv_pct_of_company_total, months_open, due_per_month, remaining_inv_pct],
        list_transform(categories, lambda category: (category = currency)::DOUBLE)
    ) AS features,
    collected_per_month, inv_company_weight
FROM listed
