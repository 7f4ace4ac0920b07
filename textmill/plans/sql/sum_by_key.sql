-- 64-bit total of the valid integers of each file.
SELECT path, CAST(sum(CAST(line AS INTEGER)) AS BIGINT) AS total
FROM number_lines WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false) GROUP BY path
