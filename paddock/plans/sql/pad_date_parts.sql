-- Four-digit year and two-digit month and day as text.
SELECT entry_id, delivered_at, CAST(2000 + "year" AS VARCHAR) AS year_yyyy, lpad(CAST(month AS VARCHAR), 2, '0') AS month_mm, lpad(CAST(day AS VARCHAR), 2, '0') AS day_dd FROM race_entries
