-- Lines found under two or more distinct paths.
SELECT line, CAST(count(DISTINCT path) AS BIGINT) AS n_files
FROM dated_lines WHERE line IS NOT NULL GROUP BY line HAVING count(DISTINCT path) >= 2
