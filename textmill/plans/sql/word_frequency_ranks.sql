-- Words numbered by count descending, then by word bytes.
WITH counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
  GROUP BY word
)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS pos FROM counts
