-- Argmax class of each latest row with a complete vector; lowest class on ties.
WITH latest AS (
    SELECT model, slide, y_true, probs FROM (
        SELECT *, row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) AS rn
        FROM model_outputs
    ) WHERE rn = 1
)
SELECT model, slide, y_true, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS y_pred
FROM latest WHERE list_count(probs) = len(probs)
