-- Token occurrences over the latest delivery of each file, each loaded row once.
WITH r AS (SELECT DISTINCT path, line_no, line, arrived_at FROM prose_lines),
latest AS (SELECT path, max(arrived_at) AS m FROM r GROUP BY path)
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (
  SELECT unnest(regexp_extract_all(r.line, '[^ \t\n\r\f]+')) AS word
  FROM r JOIN latest ON r.path = latest.path AND r.arrived_at = latest.m
)
GROUP BY word
