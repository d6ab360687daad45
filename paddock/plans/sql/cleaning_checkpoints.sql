-- Row counts at each checkpoint of the cleaning and training stages.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
t AS (SELECT * FROM cur WHERE (track_cd IS NULL OR track_cd NOT IN (51, 52, 53, 54, 55, 56, 57, 58, 59))),
s AS (SELECT entry_id, CASE WHEN horse_name IS NULL OR horse_name IN ('', 'NA') THEN 'Nan' ELSE horse_name END || CASE WHEN producer_name IS NULL OR producer_name IN ('', 'NA') THEN 'Nan' ELSE producer_name END || CASE WHEN horse_father IS NULL OR horse_father IN ('', 'NA') THEN 'Nan' ELSE horse_father END || CASE WHEN horse_mother IS NULL OR horse_mother IN ('', 'NA') THEN 'Nan' ELSE horse_mother END AS hk, make_date(2000 + "year", "month", "day") AS d FROM t WHERE (abnormal_code IS NULL OR (abnormal_code = 0 AND NOT (coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false))))),
o AS (SELECT *, row_number() OVER (PARTITION BY hk ORDER BY d DESC, entry_id DESC) AS pos, count(*) OVER (PARTITION BY hk) AS n FROM s),
m AS (SELECT max(n) AS mx FROM o),
c AS (SELECT o.* FROM o, m WHERE pos <= mx - 3)
SELECT 'input_rows' AS checkpoint, CAST(count(*) AS BIGINT) AS value FROM race_entries
UNION ALL SELECT 'current_rows', count(*) FROM cur
UNION ALL SELECT 'after_track_filter', count(*) FROM t
UNION ALL SELECT 'after_status_filter', count(*) FROM s
UNION ALL SELECT 'distinct_horses', count(DISTINCT hk) FROM s
UNION ALL SELECT 'surplus_same_day', count(*) - (SELECT count(*) FROM (SELECT DISTINCT hk, d FROM s)) FROM s
UNION ALL SELECT 'max_starts', max(n) FROM o
UNION ALL SELECT 'after_cap', count(*) FROM c
UNION ALL SELECT 'after_warmup', count(*) FROM c WHERE d > (SELECT min(d) FROM c) + 360
