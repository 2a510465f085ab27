-- Rows whose (slide, y_true) every model scored.
WITH latest AS (
    SELECT model, slide, y_true, probs FROM (
        SELECT *, row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) AS rn
        FROM model_outputs
    ) WHERE rn = 1
),
t AS (SELECT * FROM latest WHERE y_true IS NOT NULL),
pairs AS (
    SELECT slide, y_true FROM t GROUP BY slide, y_true
    HAVING count(*) = (SELECT count(DISTINCT model) FROM t)
)
SELECT t.model, t.slide, t.y_true, t.probs FROM t JOIN pairs USING (slide, y_true)
