-- Accuracy, AUC, AP and F1 per model.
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
acc AS (
    SELECT model, count(*) AS n, avg(CASE WHEN y_true = y_pred THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM kept GROUP BY model
),
k AS (SELECT model, max(len(probs)) AS k FROM kept GROUP BY model),
cls AS (SELECT model, k, unnest(range(0, k)) AS c FROM k),
pc AS (
    SELECT cls.model, cls.k, cls.c,
           count(*) FILTER (WHERE kept.y_true = cls.c AND kept.y_pred = cls.c) AS tp,
           count(*) FILTER (WHERE kept.y_true <> cls.c AND kept.y_pred = cls.c) AS fp,
           count(*) FILTER (WHERE kept.y_true = cls.c AND kept.y_pred <> cls.c) AS fn
    FROM cls JOIN kept ON kept.model = cls.model GROUP BY cls.model, cls.k, cls.c
),
f AS (
    SELECT model, k, c, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM pc
),
f1 AS (
    SELECT model, CASE WHEN max(k) = 2 THEN max(f1) FILTER (WHERE c = 1) ELSE avg(f1) END AS f1
    FROM f GROUP BY model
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
),
sm AS (
    SELECT model,
           avg(auc) AS auc_macro, avg(ap) AS ap_macro,
           max(auc) FILTER (WHERE class_idx = 1) AS auc_pos, max(ap) FILTER (WHERE class_idx = 1) AS ap_pos
    FROM per_class GROUP BY model
),
metrics AS (
    SELECT acc.model, acc.n, acc.accuracy,
           CASE WHEN k.k = 2 THEN sm.auc_pos ELSE sm.auc_macro END AS auc,
           coalesce(CASE WHEN k.k = 2 THEN sm.ap_pos ELSE sm.ap_macro END, 0.0) AS ap,
           f1.f1
    FROM acc JOIN k USING (model) LEFT JOIN sm USING (model) LEFT JOIN f1 USING (model)
)
SELECT model, n, accuracy, auc, ap, f1 FROM metrics
