-- The label table as received: every row, values unchanged.
SELECT patient, slide, label, site, stage, received_at FROM cohort_labels
