-- Both line tables, every row kept.
SELECT path, line_no, line, arrived_at FROM dated_lines
UNION ALL
SELECT path, line_no, line, arrived_at FROM number_lines
