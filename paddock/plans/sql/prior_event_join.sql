-- The horse's previous entry by recency position, as a self-join on position + 1.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur),
o AS (SELECT *, row_number() OVER (PARTITION BY hk ORDER BY d DESC, entry_id DESC) AS pos FROM k)
SELECT a.entry_id, b."rank" AS p_rank_0, b.d AS p_date_0 FROM o a LEFT JOIN o b ON a.hk = b.hk AND b.pos = a.pos + 1
