-- Per bag: current tiles, usable current tiles, all rows and the latest extraction.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
),
c AS (
    SELECT preset, slide, count(*) AS n_tiles,
           count(*) FILTER (WHERE features IS NOT NULL AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))) AS n_usable
    FROM cur GROUP BY ALL
),
a AS (SELECT preset, slide, count(*) AS n_rows, max(extracted_at) AS last_extracted FROM tile_features GROUP BY ALL)
SELECT preset, slide, n_tiles, n_usable, n_rows, last_extracted FROM c JOIN a USING (preset, slide)
