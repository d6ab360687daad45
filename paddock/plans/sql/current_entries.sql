-- Current version of each entry: the latest delivered_at per entry_id.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
)
SELECT * FROM cur
