-- Current tiles of slides listed in the cohort.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
)
SELECT preset, slide, tile_idx, loc_x, loc_y, features FROM cur
WHERE slide IN (SELECT slide FROM cohort_labels WHERE slide IS NOT NULL)
