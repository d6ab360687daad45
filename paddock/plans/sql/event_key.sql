-- Compact race key: year, padded month, unpadded day, venue, padded race number.
SELECT entry_id, delivered_at, CAST("year" AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || CAST("day" AS VARCHAR) || place || lpad(CAST(race_num AS VARCHAR), 2, '0') AS race_key FROM race_entries
