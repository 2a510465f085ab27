-- Per parameter set: its params and the sorted fold details.
WITH f AS (SELECT DISTINCT ON (trial_id) * FROM trial_folds)
SELECT param_key, any_value(params) AS params,
       list({'fold': fold, 'val_loss': val_loss, 'val_accuracy': val_accuracy, 'training_time': training_time, 'error': error}
            ORDER BY fold, val_loss, val_accuracy, training_time, error) AS folds
FROM f GROUP BY param_key
