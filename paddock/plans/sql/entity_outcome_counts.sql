-- Horse placings over four horizons, as an inequality self-join.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur)
SELECT a.entry_id,
  count(*) FILTER (WHERE b."rank" = 1 AND b.d > a.d - 90) AS horse_rank1_last90D,
  count(*) FILTER (WHERE b."rank" = 1 AND b.d > a.d - 180) AS horse_rank1_last180D,
  count(*) FILTER (WHERE b."rank" = 1 AND b.d > a.d - 270) AS horse_rank1_last270D,
  count(*) FILTER (WHERE b."rank" = 1 AND b.d > a.d - 360) AS horse_rank1_last360D,
  count(*) FILTER (WHERE b."rank" = 2 AND b.d > a.d - 90) AS horse_rank2_last90D,
  count(*) FILTER (WHERE b."rank" = 2 AND b.d > a.d - 180) AS horse_rank2_last180D,
  count(*) FILTER (WHERE b."rank" = 2 AND b.d > a.d - 270) AS horse_rank2_last270D,
  count(*) FILTER (WHERE b."rank" = 2 AND b.d > a.d - 360) AS horse_rank2_last360D,
  count(*) FILTER (WHERE b."rank" = 3 AND b.d > a.d - 90) AS horse_rank3_last90D,
  count(*) FILTER (WHERE b."rank" = 3 AND b.d > a.d - 180) AS horse_rank3_last180D,
  count(*) FILTER (WHERE b."rank" = 3 AND b.d > a.d - 270) AS horse_rank3_last270D,
  count(*) FILTER (WHERE b."rank" = 3 AND b.d > a.d - 360) AS horse_rank3_last360D
FROM k a LEFT JOIN k b ON a.hk = b.hk AND b.d < a.d AND b.d > a.d - 360 GROUP BY a.entry_id
