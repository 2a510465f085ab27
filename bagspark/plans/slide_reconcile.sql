-- One inventory row per slide id found in labels, files, headers or feature vectors.
WITH stems AS (
    SELECT regexp_extract(lower_name_src, '^(.*?)(\.[oO][mM][eE]\.[tT][iI][fF][fF]?|\.[sS][vV][sS]|\.[tT][iI][fF][fF]?|\.[pP][nN][gG]|\.[nN][dD][pP][iI])$', 1) AS slide,
           length
    FROM (SELECT regexp_extract(path, '([^/]*)$', 1) AS lower_name_src, length FROM slide_files)
    WHERE regexp_matches(lower(lower_name_src), '\.(svs|tif|tiff|png|ndpi)$')
),
ids AS (
    SELECT slide FROM cohort_labels WHERE slide IS NOT NULL
    UNION SELECT slide FROM stems
    UNION SELECT slide FROM slide_headers
    UNION SELECT slide FROM tile_features
)
SELECT ids.slide,
       coalesce((SELECT bool_or(label IS NOT NULL) FROM cohort_labels c WHERE c.slide = ids.slide), false) AS has_label,
       coalesce((SELECT bool_or(length > 0) FROM stems s WHERE s.slide = ids.slide), false) AS has_file,
       coalesce((SELECT bool_or(properties IS NOT NULL) FROM slide_headers h WHERE h.slide = ids.slide), false) AS has_header,
       (SELECT count(DISTINCT preset) FROM tile_features t WHERE t.slide = ids.slide) AS n_bags
FROM ids
