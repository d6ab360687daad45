-- Average recency rank of each entry among its horse's dates.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur)
SELECT a.entry_id, CAST((SELECT count(*) FROM k b WHERE b.hk = a.hk AND b.d > a.d) + ((SELECT count(*) FROM k b WHERE b.hk = a.hk AND b.d = a.d) + 1) / 2.0 AS DOUBLE) AS "order" FROM k a
