-- Whether the pretiled root holds only known slide folders of loose tiles.
WITH e AS (
    SELECT path, string_split(substr(path, length('file:/mnt/pretiled/') + 1), '/') AS parts
    FROM tile_files WHERE starts_with(path, 'file:/mnt/pretiled/')
),
entries AS (SELECT path, parts[1] AS folder, parts[len(parts)] AS name, len(parts) AS depth FROM e),
folders AS (
    SELECT folder, bool_and(NOT (depth = 2 AND NOT (name LIKE '%.png' OR name LIKE '%.svs' OR name LIKE '%.tif' OR name LIKE '%.tiff'))) AS tiles_only
    FROM entries WHERE depth > 1 GROUP BY folder
),
known AS (SELECT DISTINCT slide FROM cohort_labels WHERE slide IS NOT NULL),
s AS (
    SELECT count(*) AS n_folders,
           count(*) FILTER (WHERE folder NOT IN (SELECT slide FROM known)) AS n_unknown,
           count(*) FILTER (WHERE NOT tiles_only) AS n_bad
    FROM folders
)
SELECT n_folders > 0 AND n_unknown = 0 AND n_bad = 0 AS pretiled, n_folders, n_unknown, n_bad FROM s
