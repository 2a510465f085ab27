-- Label map: position of each distinct label in sorted order (numeric when all are numbers).
WITH l AS (SELECT DISTINCT label FROM cohort_labels WHERE label IS NOT NULL),
f AS (SELECT bool_and(TRY_CAST(label AS DOUBLE) IS NOT NULL) AS all_num FROM l),
r AS (
    SELECT label,
           row_number() OVER (ORDER BY CASE WHEN f.all_num THEN TRY_CAST(label AS DOUBLE) END NULLS LAST, label) - 1 AS idx
    FROM l, f
)
SELECT label, CAST(idx AS INTEGER) AS class_idx, CAST(idx AS DOUBLE) AS code FROM r
