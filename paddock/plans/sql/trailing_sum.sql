-- Prize money over the 89 days before the race day, as an inequality self-join.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur)
SELECT a.entry_id, CAST(coalesce(sum(b.prize), 0) AS DOUBLE) AS prize_last90D FROM k a LEFT JOIN k b ON a.hk = b.hk AND b.d < a.d AND b.d > a.d - 90 GROUP BY a.entry_id
