-- Mean MPP skipping null and zero, rounded half up to two places.
WITH m AS (SELECT nullif(CASE WHEN regexp_matches(trim(properties['openslide.mpp-x']), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(trim(properties['openslide.mpp-x']) AS DOUBLE) END, 0) AS mpp FROM slide_headers)
SELECT floor(avg(mpp) * 100 + 0.5) / 100 AS avg_mpp, avg(mpp) AS raw_mpp, count(mpp) AS n FROM m
