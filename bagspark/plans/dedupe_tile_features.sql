-- Current row per tile and how many distinct tile ids it had.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
),
v AS (SELECT preset, slide, tile_idx, count(DISTINCT tile_id) AS n_versions FROM tile_features GROUP BY ALL)
SELECT preset, slide, tile_idx, tile_id, loc_x, loc_y, features, extracted_at, n_versions FROM cur JOIN v USING (preset, slide, tile_idx)
