-- Annotation problems: null slides per patient, then per slide the first problem that applies.
WITH per_slide AS (
    SELECT slide, min(patient) AS patient, count(*) AS n_rows,
           CASE WHEN count(label) = 0 THEN 'no_label'
                WHEN count(DISTINCT patient) > 1 THEN 'many_patients'
                WHEN count(DISTINCT label) > 1 THEN 'label_changed' END AS problem
    FROM cohort_labels WHERE slide IS NOT NULL GROUP BY slide
)
SELECT slide, patient, problem, n_rows FROM per_slide WHERE problem IS NOT NULL
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS slide, patient, 'null_slide' AS problem, count(*) AS n_rows
FROM cohort_labels WHERE slide IS NULL GROUP BY patient
