-- ROC points per model and class with both outcomes, at every distinct score, plus the origin.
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
    FROM sc GROUP BY model, class_idx HAVING n_pos > 0 AND n_neg > 0
),
thr AS (SELECT DISTINCT model, class_idx, score FROM sc),
pts AS (
    SELECT t.model, t.class_idx, t.score AS threshold,
           count(*) FILTER (WHERE NOT s.is_pos) * 1.0 / pn.n_neg AS fpr,
           count(*) FILTER (WHERE s.is_pos) * 1.0 / pn.n_pos AS tpr
    FROM thr t JOIN pn USING (model, class_idx)
    JOIN sc s ON s.model = t.model AND s.class_idx = t.class_idx AND s.score >= t.score
    GROUP BY t.model, t.class_idx, t.score, pn.n_neg, pn.n_pos
)
SELECT model, class_idx, threshold, fpr, tpr FROM pts
UNION ALL
SELECT model, class_idx, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM pn
