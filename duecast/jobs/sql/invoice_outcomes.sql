-- uses: outcome_rule_matches
SELECT invoice_id, company_id, customer_id, status, currency, invoice_date, due_date, cleared_date, collected_date,
    final_date_open, forecast_date, amount_inv, converted_amount_inv, 1 - level AS final_remaining_inv_pct
FROM outcome_rule_matches
JOIN (SELECT invoice_id, max(amount_pmt_pct_cum) AS level FROM training_ledger GROUP BY ALL) USING (invoice_id)
WHERE NOT list_contains(matches, true)
