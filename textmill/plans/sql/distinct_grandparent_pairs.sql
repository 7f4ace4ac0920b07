-- Grandchild-grandparent pairs, each once.
WITH edges AS (
  SELECT regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 1) AS child,
         regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 2) AS parent
  FROM edge_lines
  WHERE regexp_matches(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$')
    AND regexp_extract(line, '^[ \t]*([^ \t]+)', 1) <> 'child'
)
SELECT DISTINCT a.child AS grandchild, b.parent AS grandparent FROM edges a JOIN edges b ON a.parent = b.child
