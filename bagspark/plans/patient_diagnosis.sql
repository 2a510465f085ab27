-- Mean over models per slide, then over slides per patient, beside the agreed recorded class.
WITH latest AS (
    SELECT * FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY model, slide ORDER BY scored_at DESC, CAST(probs AS VARCHAR)) = 1
),
good AS (SELECT slide, probs FROM latest WHERE list_count(probs) = len(probs) AND len(probs) > 0),
owner AS (SELECT slide, min(patient) AS patient FROM cohort_labels WHERE slide IS NOT NULL GROUP BY slide),
by_slide AS (SELECT slide, avg(probs[1]) AS a, avg(probs[2]) AS b, avg(probs[3]) AS c FROM good GROUP BY slide),
by_patient AS (
    SELECT patient, count(*) AS n_slides, [avg(a), avg(b), avg(c)] AS probs
    FROM by_slide JOIN owner USING (slide) GROUP BY patient
),
label AS (
    SELECT slide, label FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, label) = 1
),
truth AS (
    SELECT patient, CASE WHEN min(label) = max(label) THEN list_position(['ADC', 'LCC', 'SCC'], min(label)) - 1 END AS y_true
    FROM label JOIN owner USING (slide) WHERE label IN ('ADC', 'LCC', 'SCC') GROUP BY patient
)
SELECT patient, n_slides, probs,
       CASE WHEN probs[1] >= list_max(probs) - 1e-9 THEN 0 WHEN probs[2] >= list_max(probs) - 1e-9 THEN 1 ELSE 2 END AS y_pred,
       CAST(y_true AS INTEGER) AS y_true
FROM by_patient LEFT JOIN truth USING (patient)
