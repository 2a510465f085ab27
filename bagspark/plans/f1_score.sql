-- Macro F1 per model (class 1 only for two classes).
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
)
SELECT model, f1 FROM f1
