-- Each horse's latest rows up to the largest horse's count minus three.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur),
o AS (SELECT *, row_number() OVER (PARTITION BY hk ORDER BY d DESC, entry_id DESC) AS pos, count(*) OVER (PARTITION BY hk) AS n FROM k)
SELECT entry_id, hk AS horse_key, d AS date FROM o WHERE pos <= (SELECT max(n) FROM o) - 3
