-- The training set with the chosen version's predictions; empty without such a version.
-- uses: training_set, chosen_version
WITH unscored AS (FROM training_set JOIN chosen_version ON true)
SELECT * FROM {{linear_scores}}
