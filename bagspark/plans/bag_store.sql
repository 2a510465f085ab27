-- Current tiles of bags with no null vector, no NaN and one width.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
),
h AS (
    SELECT preset, slide, count(*) AS n,
           count(*) FILTER (WHERE features IS NULL) AS nulls,
           count(*) FILTER (WHERE features IS NOT NULL AND list_bool_or(list_transform(features, lambda x: isnan(x)))) AS nans,
           min(len(features)) AS wmin, max(len(features)) AS wmax
    FROM cur GROUP BY ALL
),
valid AS (SELECT preset, slide, n, wmin AS width FROM h WHERE nulls = 0 AND nans = 0 AND wmin = wmax)
SELECT preset, slide, tile_idx, loc_x, loc_y, features FROM cur JOIN valid USING (preset, slide)
