-- Typed values of the valid lines.
SELECT path, line_no, CAST(line AS INTEGER) AS value FROM number_lines WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)
