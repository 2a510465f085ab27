-- Patient-level stratified holdout: the first round(n * 0.2) patients of each stratum validate.
WITH u AS (SELECT * FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL),
p AS (SELECT patient, min(label) AS stratum FROM u GROUP BY patient),
r AS (
    SELECT patient, stratum,
           row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || patient), patient) AS stratum_rank,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM p
)
SELECT patient, stratum, CAST(stratum_rank AS INTEGER) AS stratum_rank, CAST(n AS BIGINT) AS n,
       CASE WHEN stratum_rank <= floor(n * 0.2 + 0.5) THEN 'validation' ELSE 'train' END AS split
FROM r
