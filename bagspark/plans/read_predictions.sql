-- Latest row per (model, slide) with a usable probability vector.
WITH latest AS (
    SELECT model, slide, y_true, probs FROM (
        SELECT *, row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) AS rn
        FROM model_outputs
    ) WHERE rn = 1
)
SELECT model, slide, y_true, probs, CAST(len(probs) AS INTEGER) AS n_classes FROM latest
WHERE probs IS NOT NULL AND len(probs) > 0 AND list_count(probs) = len(probs)
