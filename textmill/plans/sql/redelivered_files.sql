-- Files of prose_lines delivered more than once.
SELECT path, CAST(count(*) AS BIGINT) AS n_deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (SELECT DISTINCT path, arrived_at FROM prose_lines)
GROUP BY path HAVING count(*) >= 2
