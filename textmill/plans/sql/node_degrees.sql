-- Edges per name as child (n_parents) and as parent (n_children).
WITH edges AS (
  SELECT regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 1) AS child,
         regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 2) AS parent
  FROM edge_lines
  WHERE regexp_matches(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$')
    AND regexp_extract(line, '^[ \t]*([^ \t]+)', 1) <> 'child'
),
ends AS (SELECT child AS name, 1 AS p, 0 AS c FROM edges UNION ALL SELECT parent, 0, 1 FROM edges)
SELECT name, CAST(sum(p) AS BIGINT) AS n_parents, CAST(sum(c) AS BIGINT) AS n_children FROM ends GROUP BY name
