-- Race date as yyyy_MM_dd.
SELECT entry_id, delivered_at, strftime(make_date(2000 + "year", "month", "day"), '%Y_%m_%d') AS date_text FROM race_entries
