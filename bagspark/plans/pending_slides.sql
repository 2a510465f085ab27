-- Labelled slides without a usable Low feature vector yet.
SELECT DISTINCT slide FROM cohort_labels
WHERE slide IS NOT NULL AND label IS NOT NULL
  AND slide NOT IN (SELECT slide FROM tile_features WHERE preset = 'Low' AND features IS NOT NULL)
