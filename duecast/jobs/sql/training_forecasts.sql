-- Each training row twice, with the month that the due date and the model predict.
-- uses: scored_training_set
SELECT *, 'due_date' AS method, month_due::BIGINT AS predicted_month FROM training_set
UNION ALL
SELECT t.*, 'model', s.predicted_month FROM training_set t LEFT JOIN scored_training_set s USING (invoice_id)
