-- Rows whose label is exactly ADC or SCC.
SELECT patient, slide, label, site, stage, received_at FROM cohort_labels
WHERE label IN ('ADC', 'SCC')
