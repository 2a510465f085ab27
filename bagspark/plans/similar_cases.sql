-- Cosine of mean tile vectors between each slide and the diagnosed slides of other patients.
WITH current AS (
    SELECT preset, slide, tile_idx, features FROM tile_features
    QUALIFY row_number() OVER (PARTITION BY preset, slide, tile_idx ORDER BY extracted_at DESC, tile_id) = 1
),
valid AS (
    SELECT preset, slide, min(len(features)) AS width FROM current GROUP BY preset, slide
    HAVING bool_and(features IS NOT NULL AND len(list_filter(features, lambda x: isnan(x))) = 0) AND min(len(features)) = max(len(features))
),
values_ AS (
    SELECT preset, slide, width, unnest(features)::DOUBLE AS x, unnest(range(len(features))) AS i
    FROM current JOIN valid USING (preset, slide)
),
means AS (SELECT preset, slide, width, i, avg(x) AS x FROM values_ GROUP BY ALL),
vectors AS (
    SELECT preset, slide, width, list(x ORDER BY i) AS v FROM means GROUP BY preset, slide, width HAVING max(abs(x)) > 0
),
cases AS (
    SELECT slide AS case_slide, label AS diagnosis FROM (
        SELECT slide, label FROM cohort_labels WHERE slide IS NOT NULL AND label IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY slide ORDER BY received_at DESC, label) = 1
    ) WHERE label IN ('ADC', 'LCC', 'SCC')
),
related AS (
    SELECT DISTINCT a.slide, b.slide AS case_slide FROM cohort_labels a JOIN cohort_labels b USING (patient)
    WHERE a.slide IS NOT NULL AND b.slide IS NOT NULL
),
pairs AS (
    SELECT a.preset, a.slide, case_slide, diagnosis, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON a.preset = b.preset AND a.width = b.width AND a.slide <> b.slide
    JOIN cases ON case_slide = b.slide
    ANTI JOIN related r ON r.slide = a.slide AND r.case_slide = b.slide
)
SELECT preset, slide, CAST(row_number() OVER (PARTITION BY preset, slide ORDER BY similarity DESC, case_slide) AS INTEGER) AS place,
       case_slide, diagnosis, similarity
FROM pairs QUALIFY place <= 5
