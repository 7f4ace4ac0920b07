-- Deliveries that arrived after the date in their folder name.
WITH d AS (
  SELECT DISTINCT path,
    TRY_CAST(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS folder_day,
    CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day
  FROM prose_lines
)
SELECT path, folder_day, arrival_day, CAST(date_diff('day', folder_day, arrival_day) AS INTEGER) AS days_late
FROM d WHERE folder_day IS NOT NULL AND arrival_day > folder_day
