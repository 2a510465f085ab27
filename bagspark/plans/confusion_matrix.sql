-- Dense confusion counts per model over classes 0..K-1.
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
grid AS (
    SELECT model, CAST(t AS INTEGER) AS y_true, CAST(p AS INTEGER) AS y_pred
    FROM (SELECT model, unnest(range(0, k)) AS t, k FROM k), (SELECT unnest(range(0, 64)) AS p)
    WHERE p < k
),
c AS (SELECT model, y_true, y_pred, count(*) AS n FROM kept GROUP BY ALL)
SELECT g.model, g.y_true, g.y_pred, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN c ON g.model = c.model AND g.y_true = c.y_true AND g.y_pred = c.y_pred
