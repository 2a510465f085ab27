-- Latest row per (model, slide) in the wide layout.
WITH latest AS (
    SELECT model, slide, y_true, probs FROM (
        SELECT *, row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) AS rn
        FROM model_outputs
    ) WHERE rn = 1
)
SELECT model, slide, y_true, probs[1] AS y_pred0, probs[2] AS y_pred1, probs[3] AS y_pred2 FROM latest
