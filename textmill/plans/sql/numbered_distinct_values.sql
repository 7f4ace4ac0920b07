-- Distinct valid values numbered ascending.
WITH vals AS (SELECT CAST(line AS INTEGER) AS value FROM number_lines WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false))
SELECT value, CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS pos FROM (SELECT DISTINCT value FROM vals)
