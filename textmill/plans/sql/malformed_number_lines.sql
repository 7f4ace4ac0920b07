-- Every row that is not a valid 32-bit integer.
SELECT path, line_no, line, arrived_at FROM number_lines WHERE NOT coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)
