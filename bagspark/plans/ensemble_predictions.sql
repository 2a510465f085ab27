-- Mean probability per class over models on aligned slides, and its argmax.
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
),
a AS (SELECT t.* FROM t JOIN pairs USING (slide, y_true)),
per_class AS (
    SELECT slide, y_true, c, coalesce(avg(probs[c + 1]), 0.0) AS p
    FROM (SELECT *, unnest(range(0, len(probs))) AS c FROM a)
    GROUP BY slide, y_true, c
),
e AS (SELECT slide, y_true, list(p ORDER BY c) AS probs FROM per_class GROUP BY slide, y_true)
SELECT slide, y_true, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS y_pred_label FROM e
