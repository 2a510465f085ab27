-- Patient-level test, validation and train sides per slide (t then v of each stratum).
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
p AS (SELECT patient, min(label) AS stratum FROM u GROUP BY patient),
r AS (
    SELECT patient,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || patient), patient) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM p
),
s AS (
    SELECT patient, rk, floor(n * 0.2 + 0.5) AS t, floor((n - floor(n * 0.2 + 0.5)) * 0.2 + 0.5) AS v FROM r
),
owner AS (SELECT slide, min(patient) AS patient FROM u GROUP BY slide)
SELECT o.slide, o.patient,
       CASE WHEN s.rk <= s.t THEN 'test' WHEN s.rk <= s.t + s.v THEN 'validation' ELSE 'train' END AS split
FROM owner o JOIN s USING (patient)
