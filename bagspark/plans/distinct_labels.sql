-- Distinct non-null labels.
SELECT DISTINCT label FROM cohort_labels WHERE label IS NOT NULL
