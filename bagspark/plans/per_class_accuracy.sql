-- Recall per model and true class 0..K-1.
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
grid AS (SELECT model, CAST(unnest(range(0, k)) AS INTEGER) AS y_true FROM k),
c AS (
    SELECT model, y_true, count(*) AS n_true, count(*) FILTER (WHERE y_pred = y_true) AS n_correct
    FROM kept GROUP BY ALL
)
SELECT g.model, g.y_true, CAST(coalesce(n_true, 0) AS BIGINT) AS n_true,
       CAST(coalesce(n_correct, 0) AS BIGINT) AS n_correct,
       CAST(n_correct AS DOUBLE) / n_true AS recall
FROM grid g LEFT JOIN c USING (model, y_true)
