-- Per parameter set: fold counts and summaries over non-null values.
WITH f AS (SELECT DISTINCT ON (trial_id) * FROM trial_folds)
SELECT param_key, count(*) AS n_folds, count(error) AS n_failed,
       sum(training_time) AS total_time, avg(training_time) AS mean_time, stddev_pop(training_time) AS std_time,
       avg(val_loss) AS mean_loss, stddev_pop(val_loss) AS std_loss, min(val_loss) AS min_loss,
       avg(val_accuracy) AS mean_acc, stddev_pop(val_accuracy) AS std_acc, max(val_accuracy) AS max_acc,
       avg(peak_memory_mb) AS mean_memory, max(peak_memory_mb) AS max_memory
FROM f GROUP BY param_key
