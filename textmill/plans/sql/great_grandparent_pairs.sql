-- One row per path of three edges.
WITH edges AS (
  SELECT regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 1) AS child,
         regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 2) AS parent
  FROM edge_lines
  WHERE regexp_matches(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$')
    AND regexp_extract(line, '^[ \t]*([^ \t]+)', 1) <> 'child'
)
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM edges a JOIN edges b ON a.parent = b.child JOIN edges c ON b.parent = c.child
