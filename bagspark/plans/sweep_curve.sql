-- Mean accuracy and loss of successful folds per learning rate.
WITH f AS (SELECT DISTINCT ON (trial_id) * FROM trial_folds),
v AS (SELECT *, TRY_CAST(trim(params['lr']) AS DOUBLE) AS value FROM f)
SELECT value, count(DISTINCT param_key) AS n_sets, count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
       avg(val_accuracy) FILTER (WHERE error IS NULL) AS mean_acc, avg(val_loss) FILTER (WHERE error IS NULL) AS mean_loss
FROM v WHERE value IS NOT NULL GROUP BY value
