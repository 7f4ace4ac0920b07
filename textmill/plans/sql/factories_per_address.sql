-- Join rows per distinct address record.
WITH mixed AS (
  SELECT path, line_no, line, arrived_at FROM factory_lines
  UNION ALL
  SELECT path, line_no, line, arrived_at FROM address_lines
),
classified AS (
  SELECT *,
    CASE
      WHEN line IS NULL THEN NULL
      WHEN contains(line, 'factoryname') OR contains(line, 'addressID') THEN 'header'
      WHEN regexp_matches(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$') THEN 'right'
      WHEN regexp_matches(line, '(?s)^[ \t]*(.*[^ \t])[ \t]+([0-9]+)[ \t]*$') THEN 'left'
    END AS kind
  FROM mixed
),
records AS (
  SELECT kind AS side,
    CASE kind WHEN 'right' THEN regexp_extract(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$', 2)
              ELSE regexp_extract(line, '(?s)^[ \t]*(.*[^ \t])[ \t]+([0-9]+)[ \t]*$', 1) END AS name,
    CASE kind WHEN 'right' THEN regexp_extract(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$', 1)
              ELSE regexp_extract(line, '(?s)^[ \t]*(.*[^ \t])[ \t]+([0-9]+)[ \t]*$', 2) END AS id
  FROM classified WHERE kind IN ('left', 'right')
)
SELECT a.id AS address_id, a.name AS address_name, CAST(count(*) AS BIGINT) AS n_factories
FROM records f JOIN records a ON f.id = a.id WHERE f.side = 'left' AND a.side = 'right'
GROUP BY 1, 2
