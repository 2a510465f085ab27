-- Slides and classes per split side, plus the total (split null).
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
sl AS (
    SELECT slide, label FROM (
        SELECT slide, label, row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, label) AS rn FROM u
    ) WHERE rn = 1
),
p AS (SELECT patient, min(label) AS stratum FROM u GROUP BY patient),
r AS (
    SELECT patient,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || patient), patient) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM p
),
owner AS (SELECT slide, min(patient) AS patient FROM u GROUP BY slide),
sides AS (
    SELECT o.slide, CASE WHEN r.rk <= floor(r.n * 0.2 + 0.5) THEN 'validation' ELSE 'train' END AS split
    FROM owner o JOIN r USING (patient)
)
SELECT split, count(DISTINCT sl.slide) AS n_slides, count(DISTINCT label) AS n_classes
FROM sl LEFT JOIN sides USING (slide)
GROUP BY ROLLUP (split)
