-- Previous finish, days since the last start and placings of usable current entries.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, CASE WHEN horse_name IS NULL OR horse_name IN ('', 'NA') THEN 'Nan' ELSE horse_name END || CASE WHEN producer_name IS NULL OR producer_name IN ('', 'NA') THEN 'Nan' ELSE producer_name END || CASE WHEN horse_father IS NULL OR horse_father IN ('', 'NA') THEN 'Nan' ELSE horse_father END || CASE WHEN horse_mother IS NULL OR horse_mother IN ('', 'NA') THEN 'Nan' ELSE horse_mother END AS hk, make_date(2000 + "year", "month", "day") AS d, "rank" FROM cur WHERE (track_cd IS NULL OR track_cd NOT IN (51, 52, 53, 54, 55, 56, 57, 58, 59)) AND (abnormal_code IS NULL OR (abnormal_code = 0 AND NOT (coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false))))),
prev AS (SELECT entry_id, d, lag("rank") OVER w AS p_rank_0, CAST(datediff('day', lag(d) OVER w, d) AS INTEGER) AS p_days_0 FROM k WINDOW w AS (PARTITION BY hk ORDER BY d, entry_id)),
c AS (SELECT a.entry_id,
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
FROM k a LEFT JOIN k b ON a.hk = b.hk AND b.d < a.d AND b.d > a.d - 360 GROUP BY a.entry_id)
SELECT prev.entry_id, prev.d AS date, prev.p_rank_0, prev.p_days_0, c.* EXCLUDE (entry_id) FROM prev JOIN c USING (entry_id)
