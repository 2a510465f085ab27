-- Attention MIL computed with joins and sums: tile scores, bag softmax, pooled vector, head.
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
z AS (
    SELECT h.model, h.slide, h.d, sum(a.a * CAST(h.hv AS DOUBLE)) AS z
    FROM h JOIN a ON h.model = a.model AND h.slide = a.slide AND h.tile_idx = a.tile_idx
    GROUP BY h.model, h.slide, h.d
),
hw AS (
    SELECT model, unnest(weights) AS wt, unnest(range(0, len(weights))) AS i, shape[2] AS dd
    FROM tens WHERE tensor = 'head.weight'
),
hb AS (SELECT model, unnest(weights) AS bias, unnest(range(0, len(weights))) AS k FROM tens WHERE tensor = 'head.bias'),
lg AS (
    SELECT z.model, z.slide, hw.i // hw.dd AS k, sum(hw.wt * z.z) AS lw
    FROM z JOIN hw ON z.model = hw.model AND z.d = hw.i % hw.dd
    GROUP BY z.model, z.slide, hw.i // hw.dd
),
logit AS (
    SELECT lg.model, lg.slide, lg.k, lg.lw + hb.bias AS logit
    FROM lg JOIN hb ON lg.model = hb.model AND lg.k = hb.k
),
le AS (SELECT *, exp(logit - max(logit) OVER (PARTITION BY model, slide)) AS e FROM logit),
pr AS (SELECT model, slide, k, logit, e / sum(e) OVER (PARTITION BY model, slide) AS p FROM le),
out AS (
    SELECT model, slide, list(logit ORDER BY k) AS logits, list(p ORDER BY k) AS probs FROM pr GROUP BY model, slide
),
counts AS (SELECT model, slide, count(*) AS n_tiles FROM a GROUP BY model, slide)
SELECT out.model, out.slide, counts.n_tiles, out.logits, out.probs FROM out JOIN counts USING (model, slide)
