-- The lowest known magnification.
WITH m AS (SELECT CASE WHEN properties['openslide.objective-power'] IS NOT NULL AND trim(properties['openslide.objective-power']) <> '' THEN TRY_CAST(trim(properties['openslide.objective-power']) AS DOUBLE)
          WHEN (CASE WHEN regexp_matches(trim(properties['openslide.mpp-x']), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(trim(properties['openslide.mpp-x']) AS DOUBLE) END) <> 0 THEN 10.0 / (CASE WHEN regexp_matches(trim(properties['openslide.mpp-x']), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(trim(properties['openslide.mpp-x']) AS DOUBLE) END) END AS mag FROM slide_headers)
SELECT min(mag) AS lowest, count(mag) AS n FROM m
