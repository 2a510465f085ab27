-- Per preset: tile size, magnification, the MPP used and the tile width in microns.
WITH m AS (SELECT nullif(CASE WHEN regexp_matches(trim(properties['openslide.mpp-x']), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(trim(properties['openslide.mpp-x']) AS DOUBLE) END, 0) AS mpp FROM slide_headers),
c AS (SELECT floor(avg(mpp) * 100 + 0.5) / 100 AS mpp FROM m),
presets(preset, tile_px, magnification, default_mpp) AS (
    VALUES ('Ultra_Low', 2000, '5x', 2.0), ('Low', 1000, '10x', 1.0), ('High', 299, '20x', 0.5), ('Ultra', 224, '40x', 0.25)
)
SELECT preset, CAST(tile_px AS INTEGER) AS tile_px, magnification,
       CAST(coalesce(c.mpp, default_mpp) AS DOUBLE) AS mpp,
       CAST(floor(tile_px * coalesce(c.mpp, default_mpp)) AS INTEGER) AS tile_um
FROM presets, c
