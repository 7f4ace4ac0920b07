-- Parsed edges of every well-formed non-header line.
SELECT path, line_no,
  regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 1) AS child,
  regexp_extract(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$', 2) AS parent
FROM edge_lines
WHERE regexp_matches(line, '(?s)^[ \t]*([^ \t]+)[ \t]+(.*[^ \t])[ \t]*$')
  AND regexp_extract(line, '^[ \t]*([^ \t]+)', 1) <> 'child'
