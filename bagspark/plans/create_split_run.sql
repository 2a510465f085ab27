-- Slide-level train and validation sides from the patient-level stratified holdout.
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
p AS (SELECT patient, min(label) AS stratum FROM u GROUP BY patient),
r AS (
    SELECT patient,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || patient), patient) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM p
),
owner AS (SELECT slide, min(patient) AS patient FROM u GROUP BY slide)
SELECT o.slide, o.patient,
       CASE WHEN r.rk <= floor(r.n * 0.2 + 0.5) THEN 'validation' ELSE 'train' END AS split
FROM owner o JOIN r USING (patient)
