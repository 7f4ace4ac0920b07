-- Distinct non-null lines.
SELECT DISTINCT line FROM dated_lines WHERE line IS NOT NULL
