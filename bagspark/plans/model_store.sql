-- Model folders and whether all five required artifacts are present.
WITH e AS (
    SELECT substr(path, length('file:/mnt/project/models/') + 1) AS rel FROM model_files
    WHERE starts_with(path, 'file:/mnt/project/models/')
),
a AS (SELECT split_part(rel, '/', 1) AS model, substr(rel, strpos(rel, '/') + 1) AS artifact FROM e WHERE strpos(rel, '/') > 0)
SELECT model,
       CAST(count(DISTINCT artifact) FILTER (WHERE artifact IN ('models/best_valid.pth', 'predictions.parquet',
            'history.csv', 'mil_params.json', 'slide_manifest.csv')) AS INTEGER) AS n_required,
       count(*) AS n_files,
       count(DISTINCT artifact) FILTER (WHERE artifact IN ('models/best_valid.pth', 'predictions.parquet',
            'history.csv', 'mil_params.json', 'slide_manifest.csv')) = 5 AS complete
FROM a GROUP BY model
