-- Why each tile's pixels cannot be used (null when usable).
SELECT tile_id, slide, CAST(octet_length(pixels) AS INTEGER) AS n_bytes,
       CASE WHEN pixels IS NULL THEN 'missing' WHEN octet_length(pixels) <> width * height * 3 THEN 'size' END AS reason
FROM tile_pixels
