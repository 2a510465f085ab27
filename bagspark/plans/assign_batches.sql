-- Files in path order cut into batches of ten.
SELECT path, CAST((rn - 1) // 10 AS INTEGER) AS batch, CAST((rn - 1) % 10 AS INTEGER) AS pos
FROM (SELECT path, row_number() OVER (ORDER BY path) AS rn FROM slide_files)
