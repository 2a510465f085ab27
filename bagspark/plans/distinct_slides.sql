-- Distinct non-null slide ids.
SELECT DISTINCT slide FROM cohort_labels WHERE slide IS NOT NULL
