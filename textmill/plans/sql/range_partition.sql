-- Each valid value with its equal-width shard (n=8, max_value=65223).
WITH vals AS (SELECT CAST(line AS INTEGER) AS value FROM number_lines WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false))
SELECT value, CAST(least(7, greatest(0, value // (65223 // 8 + 1))) AS INTEGER) AS bucket FROM vals
