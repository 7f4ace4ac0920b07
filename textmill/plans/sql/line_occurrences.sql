-- Rows per distinct line, nulls as one group.
SELECT line, CAST(count(*) AS BIGINT) AS n FROM dated_lines GROUP BY line
