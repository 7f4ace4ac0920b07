-- Token occurrences per UTC day of arrival.
SELECT day, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
GROUP BY day, word
