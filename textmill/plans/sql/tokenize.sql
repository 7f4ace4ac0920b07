-- One row per token occurrence.
SELECT path, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines
