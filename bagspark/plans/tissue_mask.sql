-- Otsu threshold of pixel saturation per slide, tried at every t in 0..255.
WITH t AS (
    SELECT preset, slide, width, height, hex(pixels) AS hx FROM tile_pixels
    WHERE pixels IS NOT NULL AND octet_length(pixels) = width * height * 3
),
n AS (SELECT preset, slide, count(*) AS n_tiles FROM t GROUP BY ALL),
px AS (SELECT preset, slide, hx, unnest(range(0, width * height)) AS i FROM t),
rgb AS (
    SELECT preset, slide,
           ('0x' || substr(hx, 6 * i + 1, 2))::INTEGER AS r,
           ('0x' || substr(hx, 6 * i + 3, 2))::INTEGER AS g,
           ('0x' || substr(hx, 6 * i + 5, 2))::INTEGER AS b
    FROM px
),
bins AS (
    SELECT preset, slide,
           CASE WHEN greatest(r, g, b) = 0 THEN 0
                ELSE (255 * (greatest(r, g, b) - least(r, g, b))) // greatest(r, g, b) END AS bin
    FROM rgb
),
tot AS (SELECT preset, slide, count(*) AS total, avg(bin) AS mu FROM bins GROUP BY ALL),
cand AS (SELECT preset, slide, total, unnest(range(0, 256)) AS t FROM tot),
cls AS (
    SELECT c.preset, c.slide, c.t, c.total,
           count(*) FILTER (WHERE b.bin <= c.t) AS n0, count(*) FILTER (WHERE b.bin > c.t) AS n1,
           avg(b.bin) FILTER (WHERE b.bin <= c.t) AS mu0, avg(b.bin) FILTER (WHERE b.bin > c.t) AS mu1
    FROM cand c JOIN bins b ON b.preset = c.preset AND b.slide = c.slide
    GROUP BY c.preset, c.slide, c.t, c.total
),
v AS (
    SELECT preset, slide, t, n1 * 1.0 / total AS frac,
           CASE WHEN n0 > 0 AND n1 > 0 THEN (n0 * 1.0 / total) * (n1 * 1.0 / total) * (mu0 - mu1) * (mu0 - mu1) ELSE 0.0 END AS var
    FROM cls
),
best AS (SELECT preset, slide, t, frac, row_number() OVER (PARTITION BY preset, slide ORDER BY var DESC, t) AS rn FROM v)
SELECT best.preset, best.slide, n.n_tiles, CAST(best.t AS INTEGER) AS threshold, best.frac AS tissue_fraction
FROM best JOIN n USING (preset, slide) WHERE rn = 1
