WITH parts AS (
  SELECT regexp_extract(line, '^\x{FEFF}?[ \t]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[ \t]+([^ \t\r\n]+)[ \t\r]*$', ['day', 'code']) AS p
  FROM dated_lines
)
SELECT TRY_CAST(p.day AS DATE) AS record_date, p.code AS code, count(*) AS n_lines
FROM parts
WHERE TRY_CAST(p.day AS DATE) >= DATE '0001-01-01'
GROUP BY ALL
