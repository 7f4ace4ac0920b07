-- Valid values per equal-width shard, empty shards included.
WITH vals AS (SELECT CAST(line AS INTEGER) AS value FROM number_lines WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)),
counts AS (SELECT CAST(least(7, greatest(0, value // (65223 // 8 + 1))) AS INTEGER) AS bucket, count(*) AS c FROM vals GROUP BY 1)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(coalesce(c, 0) AS BIGINT) AS n_values
FROM range(8) AS b(bucket) LEFT JOIN counts ON counts.bucket = b.bucket
