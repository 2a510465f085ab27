-- Mean attention per grid cell, min-max scaled within each model and slide.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) AS rn
        FROM tile_features
    ) WHERE rn = 1
),
models AS (SELECT DISTINCT model, preset, n_in, classes FROM model_tensors WHERE arch = 'attention_mil'),
tens AS (SELECT DISTINCT ON (model, tensor) model, tensor, shape, weights FROM model_tensors WHERE arch = 'attention_mil'),
bags AS (
    SELECT m.model, c.preset, c.slide
    FROM cur c JOIN models m ON c.preset = m.preset
    GROUP BY m.model, c.preset, c.slide, m.n_in
    HAVING bool_and(c.features IS NOT NULL AND len(c.features) = m.n_in
                    AND NOT list_bool_or(list_transform(c.features, lambda x: isnan(x))))
),
h AS (
    SELECT b.model, c.slide, c.tile_idx, c.loc_x, c.loc_y, c.preset, unnest(c.features) AS hv,
           unnest(range(0, len(c.features))) AS d
    FROM cur c JOIN bags b ON c.preset = b.preset AND c.slide = b.slide
),
v AS (
    SELECT model, unnest(weights) AS vv, unnest(range(0, len(weights))) AS i, shape[2] AS dd
    FROM tens WHERE tensor = 'attention.V'
),
wv AS (SELECT model, unnest(weights) AS ww, unnest(range(0, len(weights))) AS l FROM tens WHERE tensor = 'attention.w'),
u AS (
    SELECT h.model, h.slide, h.tile_idx, v.i // v.dd AS l, sum(CAST(h.hv AS DOUBLE) * v.vv) AS u
    FROM h JOIN v ON h.model = v.model AND h.d = v.i % v.dd
    GROUP BY h.model, h.slide, h.tile_idx, v.i // v.dd
),
s AS (
    SELECT u.model, u.slide, u.tile_idx, sum(tanh(u.u) * wv.ww) AS s
    FROM u JOIN wv ON u.model = wv.model AND u.l = wv.l
    GROUP BY u.model, u.slide, u.tile_idx
),
sm AS (SELECT *, exp(s - max(s) OVER (PARTITION BY model, slide)) AS e FROM s),
a AS (SELECT model, slide, tile_idx, e / sum(e) OVER (PARTITION BY model, slide) AS a FROM sm),
t AS (
    SELECT a.model, a.slide, c.loc_x, c.loc_y, a.a AS weight,
           CASE m.preset WHEN 'Low' THEN 1000 WHEN 'High' THEN 299 WHEN 'Ultra_Low' THEN 2000 WHEN 'Ultra' THEN 224 END AS px
    FROM a JOIN models m ON a.model = m.model
    JOIN cur c ON c.preset = m.preset AND c.slide = a.slide AND c.tile_idx = a.tile_idx
),
cells AS (
    SELECT model, slide, CAST(floor(loc_x / px) AS INTEGER) AS cell_x, CAST(floor(loc_y / px) AS INTEGER) AS cell_y,
           avg(weight) AS value
    FROM t GROUP BY ALL
)
SELECT model, slide, cell_x, cell_y, value,
       CASE WHEN max(value) OVER w > min(value) OVER w
            THEN (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) ELSE 0.0 END AS scaled
FROM cells WINDOW w AS (PARTITION BY model, slide)
