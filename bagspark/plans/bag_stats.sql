-- Per preset: bags, mean tiles per bag truncated, shared feature width.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
),
b AS (SELECT preset, slide, count(*) AS n FROM cur GROUP BY ALL),
w AS (SELECT preset, min(len(features)) AS wmin, max(len(features)) AS wmax FROM cur WHERE features IS NOT NULL GROUP BY preset)
SELECT b.preset, count(*) AS n_bags, CAST(floor(avg(n)) AS BIGINT) AS avg_tiles,
       CAST(CASE WHEN any_value(wmin) = any_value(wmax) THEN any_value(wmin) END AS INTEGER) AS width,
       coalesce(any_value(wmin) <> any_value(wmax), false) AS mixed_width
FROM b LEFT JOIN w USING (preset) GROUP BY b.preset
