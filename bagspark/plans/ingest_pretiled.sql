-- Loose tiles of known slide folders with grid coordinates.
WITH e AS (
    SELECT path, string_split(substr(path, length('file:/mnt/pretiled/') + 1), '/') AS parts
    FROM tile_files WHERE starts_with(path, 'file:/mnt/pretiled/')
),
entries AS (SELECT path, parts[1] AS folder, parts[len(parts)] AS name, len(parts) AS depth FROM e),
tiles AS (
    SELECT folder AS slide, path FROM entries
    WHERE depth = 2 AND (name LIKE '%.png' OR name LIKE '%.svs' OR name LIKE '%.tif' OR name LIKE '%.tiff')
      AND folder IN (SELECT slide FROM cohort_labels WHERE slide IS NOT NULL)
),
r AS (
    SELECT slide, path, row_number() OVER (PARTITION BY slide ORDER BY path) - 1 AS idx,
           least(count(*) OVER (PARTITION BY slide), 32) AS w
    FROM tiles
)
SELECT slide, path, CAST(idx AS INTEGER) AS tile_idx, CAST(idx % w AS INTEGER) AS loc_x, CAST(idx // w AS INTEGER) AS loc_y FROM r
