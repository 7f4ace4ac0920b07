-- Token occurrences per file path.
SELECT path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
GROUP BY path, word
