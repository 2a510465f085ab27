-- One current row per (patient, slide); a null slide takes the patient.
SELECT patient, slide, label, site, stage, received_at
FROM (
    SELECT patient, coalesce(slide, patient) AS slide, label, site, stage, received_at,
           row_number() OVER (PARTITION BY patient, coalesce(slide, patient)
                              ORDER BY received_at DESC, label ASC NULLS LAST) AS rn
    FROM cohort_labels
) WHERE rn = 1
