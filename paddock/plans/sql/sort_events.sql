-- Rows numbered by horse key, date, entry_id and delivery time.
WITH k AS (SELECT coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS horse_key, make_date(2000 + "year", "month", "day") AS date, entry_id, delivered_at FROM race_entries)
SELECT row_number() OVER (ORDER BY horse_key, date, entry_id, delivered_at) AS position, horse_key, date, entry_id, delivered_at FROM k
