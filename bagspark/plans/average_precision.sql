-- Step-wise average precision: mean precision at the score of each positive row.
WITH latest AS (
    SELECT model, slide, y_true, probs FROM (
        SELECT *, row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) AS rn
        FROM model_outputs
    ) WHERE rn = 1
),
kept AS (
    SELECT *, list_position(probs, list_max(probs)) - 1 AS y_pred
    FROM latest WHERE y_true IS NOT NULL AND list_count(probs) = len(probs)
),
sc AS (
    SELECT model, slide, y_true, CAST(c AS INTEGER) AS class_idx, probs[c + 1] AS score,
           y_true = c AS is_pos
    FROM (SELECT *, unnest(range(0, len(probs))) AS c FROM kept)
),
pn AS (
    SELECT model, class_idx, count(*) FILTER (WHERE is_pos) AS n_pos, count(*) FILTER (WHERE NOT is_pos) AS n_neg
    FROM sc GROUP BY model, class_idx
),
pairs AS (
    SELECT p.model, p.class_idx,
           avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
    FROM sc p JOIN sc n ON p.model = n.model AND p.class_idx = n.class_idx AND p.is_pos AND NOT n.is_pos
    GROUP BY p.model, p.class_idx
),
prec AS (
    SELECT p.model, p.class_idx, p.slide,
           count(*) FILTER (WHERE q.is_pos) * 1.0 / count(*) AS precision
    FROM sc p JOIN sc q ON p.model = q.model AND p.class_idx = q.class_idx AND q.score >= p.score
    WHERE p.is_pos
    GROUP BY p.model, p.class_idx, p.slide
),
aps AS (SELECT model, class_idx, avg(precision) AS ap FROM prec GROUP BY model, class_idx),
per_class AS (
    SELECT pn.model, pn.class_idx, pn.n_pos, pn.n_neg, pairs.auc,
           CASE WHEN pn.n_pos > 0 AND pn.n_neg > 0 THEN aps.ap END AS ap
    FROM pn LEFT JOIN pairs USING (model, class_idx) LEFT JOIN aps USING (model, class_idx)
)
SELECT model, class_idx, ap FROM per_class
