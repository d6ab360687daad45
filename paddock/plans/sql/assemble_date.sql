-- The race date.
SELECT entry_id, delivered_at, make_date(2000 + "year", "month", "day") AS date FROM race_entries
