-- Non-empty slide files with slide id and format.
WITH f AS (
    SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS name FROM slide_files WHERE length > 0
),
s AS (
    SELECT path, length,
           regexp_extract(name, '^(.*?)(\.[oO][mM][eE]\.[tT][iI][fF][fF]?|\.[sS][vV][sS]|\.[tT][iI][fF][fF]?|\.[pP][nN][gG])$', 1) AS slide,
           lower(regexp_extract(name, '^(.*?)(\.[oO][mM][eE]\.[tT][iI][fF][fF]?|\.[sS][vV][sS]|\.[tT][iI][fF][fF]?|\.[pP][nN][gG])$', 2)) AS suffix
    FROM f
    WHERE regexp_matches(lower(name), '\.(svs|tif|tiff|png)$')
),
c AS (
    SELECT path, slide, length,
           CASE WHEN suffix LIKE '.ome.%' THEN 'ome_tiff' WHEN suffix = '.png' THEN 'png'
                WHEN suffix IN ('.tif', '.tiff') THEN 'tiff' ELSE 'svs' END AS format
    FROM s
)
SELECT path, slide, format, length, format = 'png' AS needs_conversion,
       (SELECT coalesce(bool_or(format = 'png'), false) FROM c) AS any_png
FROM c
