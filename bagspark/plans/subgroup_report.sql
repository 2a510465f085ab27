-- Accuracy per model and site or stage with its Wilson interval, against the model's overall.
WITH latest AS (
    SELECT * FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) = 1
),
hit AS (
    SELECT model, slide, CAST(list_position(probs, list_max(probs)) - 1 = y_true AS INTEGER) AS hit
    FROM latest WHERE y_true IS NOT NULL AND list_count(probs) = len(probs) AND len(probs) > 0
),
site AS (
    SELECT slide, site AS value FROM cohort_labels WHERE slide IS NOT NULL AND site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, site) = 1
),
stage AS (
    SELECT slide, stage AS value FROM cohort_labels WHERE slide IS NOT NULL AND stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, stage) = 1
),
long AS (
    SELECT model, 'site' AS factor, value, hit FROM hit LEFT JOIN site USING (slide)
    UNION ALL SELECT model, 'stage', value, hit FROM hit LEFT JOIN stage USING (slide)
),
g AS (SELECT model, factor, value, count(*) AS n, avg(hit) AS p FROM long GROUP BY ALL),
o AS (SELECT model, avg(hit) AS overall FROM hit GROUP BY model),
w AS (
    SELECT *, sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4.0 * n * n)) * 1.96 AS around FROM g JOIN o USING (model)
),
i AS (
    SELECT *, (p + 1.96 * 1.96 / (2.0 * n) - around) / (1 + 1.96 * 1.96 / n) AS low,
           (p + 1.96 * 1.96 / (2.0 * n) + around) / (1 + 1.96 * 1.96 / n) AS high
    FROM w
)
SELECT model, factor, value, n, p AS accuracy, low, high, overall, high < overall AS worse FROM i
