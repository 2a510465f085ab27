-- Header properties with microns per pixel parsed as a plain decimal.
SELECT path, slide, CASE WHEN regexp_matches(trim(properties['openslide.mpp-x']), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(trim(properties['openslide.mpp-x']) AS DOUBLE) END AS mpp, properties['openslide.objective-power'] AS objective_power,
       CAST(CASE WHEN properties IS NOT NULL THEN cardinality(properties) END AS INTEGER) AS n_properties
FROM slide_headers
