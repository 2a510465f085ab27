-- Bags with their slide's current label and its class index.
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
sl AS (
    SELECT slide, label FROM (
        SELECT slide, label, row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, label) AS rn FROM u
    ) WHERE rn = 1
),
lm AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_idx
    FROM (SELECT DISTINCT label FROM cohort_labels WHERE label IS NOT NULL)
),
b AS (SELECT preset, slide, count(DISTINCT tile_idx) AS n_tiles FROM tile_features GROUP BY ALL)
SELECT b.preset, b.slide, sl.label, lm.class_idx, b.n_tiles FROM b JOIN sl USING (slide) JOIN lm USING (label)
