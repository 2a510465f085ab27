-- Columns already named patient, slide and label: one row per input row, unchanged.
SELECT patient, slide, label, site, stage, received_at FROM cohort_labels
