-- Patient-level label-aware folds: (rank - 1) mod 3 within each stratum.
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
p AS (SELECT patient, min(label) AS stratum FROM u GROUP BY patient),
r AS (
    SELECT patient,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || patient), patient) AS rk
    FROM p
),
owner AS (SELECT slide, min(patient) AS patient FROM u GROUP BY slide)
SELECT o.slide, o.patient, CAST((r.rk - 1) % 3 AS INTEGER) AS fold FROM owner o JOIN r USING (patient)
