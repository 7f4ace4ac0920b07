-- Address ids carrying two or more distinct names.
WITH pairs AS (
  SELECT DISTINCT
    regexp_extract(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$', 1) AS id,
    regexp_extract(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$', 2) AS name
  FROM address_lines
  WHERE NOT (contains(line, 'factoryname') OR contains(line, 'addressID'))
    AND regexp_matches(line, '(?s)^[ \t]*([0-9]+)[ \t]+(.*[^ \t])[ \t]*$')
)
SELECT id AS address_id, CAST(count(*) AS BIGINT) AS n_names, list_sort(list(name)) AS names
FROM pairs GROUP BY id HAVING count(*) >= 2
