-- Rate, batch size and tile cap each requested run may use.
WITH runs AS (SELECT DISTINCT ON (param_key) param_key, params FROM trial_folds),
n AS (SELECT count(DISTINCT slide) AS num_slides FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
p AS (
    SELECT param_key, params['model'] AS model, TRY_CAST(trim(params['lr']) AS DOUBLE) AS lr,
           TRY_CAST(trim(params['batch_size']) AS DOUBLE) AS batch,
           CASE WHEN lower(params['model']) = 'transmil' THEN 32 ELSE 100 END AS cap,
           CASE WHEN lower(params['model']) = 'transmil' THEN 500 ELSE 1000 END AS max_tiles
    FROM runs
)
SELECT param_key, model,
       CASE WHEN lr < 1e-5 OR lr > 1e-4 THEN 5.5e-5 ELSE lr END AS lr,
       CAST(greatest(1, least(floor(batch), floor(num_slides / 2), cap)) AS INTEGER) AS batch_size,
       CAST(max_tiles AS INTEGER) AS max_tiles,
       coalesce(lr < 1e-5 OR lr > 1e-4, false) AS lr_changed
FROM p, n
