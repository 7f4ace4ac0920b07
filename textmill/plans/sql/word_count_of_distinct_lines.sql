-- Token occurrences over the distinct non-null lines.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM (SELECT DISTINCT line FROM prose_lines WHERE line IS NOT NULL))
GROUP BY word
