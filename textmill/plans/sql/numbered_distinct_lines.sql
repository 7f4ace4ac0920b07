-- Distinct lines numbered in byte order.
SELECT line, CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS pos
FROM (SELECT DISTINCT line FROM dated_lines WHERE line IS NOT NULL)
