-- Occurrences of every distinct token of prose_lines.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
GROUP BY word
