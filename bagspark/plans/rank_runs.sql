-- Every run with its state; usable runs ranked within their preset by best validation loss.
WITH h AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run, epoch ORDER BY logged_at DESC, valid_loss NULLS LAST) = 1
),
l AS (
    SELECT run, min(valid_loss) AS best_loss, arg_min(epoch, (valid_loss, epoch)) FILTER (WHERE valid_loss IS NOT NULL) AS best_epoch
    FROM h GROUP BY run
),
f AS (
    SELECT split_part(substr(path, length('file:/mnt/project/models/') + 1), '/', 1) AS run,
           substr(path, length('file:/mnt/project/models/') + 1) AS rel, length AS bytes
    FROM model_files WHERE starts_with(path, 'file:/mnt/project/models/')
),
d AS (
    SELECT run, count(DISTINCT rel) FILTER (WHERE substr(rel, length(run) + 2) IN ('models/best_valid.pth', 'predictions.parquet',
               'history.csv', 'mil_params.json', 'slide_manifest.csv')) = 5 AS complete,
           coalesce(bool_or(bytes = 0) FILTER (WHERE rel = run || '/models/best_valid.pth'), false) AS empty
    FROM f WHERE strpos(rel, '/') > 0 GROUP BY run
),
r AS (
    SELECT run, CASE WHEN strpos(run, '-') > 0 THEN split_part(run, '-', -1) END AS preset,
           CASE WHEN d.run IS NULL THEN 'no_folder' WHEN NOT complete THEN 'incomplete' WHEN empty THEN 'empty_weights'
                WHEN l.run IS NULL THEN 'no_log' WHEN best_loss IS NULL THEN 'no_loss' ELSE 'usable' END AS status,
           best_epoch, best_loss
    FROM l FULL JOIN d USING (run)
),
p AS (
    SELECT *, CASE WHEN status = 'usable' THEN
        CAST(row_number() OVER (PARTITION BY preset, status = 'usable' ORDER BY best_loss, run) AS INTEGER) END AS place
    FROM r
)
SELECT run, preset, status, best_epoch, best_loss, place, coalesce(place <= 3, false) AS member FROM p
