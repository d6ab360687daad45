-- Each entry's own jockey-surface-day totals.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, jockey, field, make_date(2000 + "year", "month", "day") AS d, "rank" FROM cur),
t AS (SELECT jockey, field, d, count(*) FILTER (WHERE "rank" = 1) AS day_rank_1, count(*) FILTER (WHERE "rank" = 2) AS day_rank_2, count(*) FILTER (WHERE "rank" = 3) AS day_rank_3 FROM k GROUP BY ALL)
SELECT k.entry_id, t.day_rank_1, t.day_rank_2, t.day_rank_3 FROM k LEFT JOIN t ON k.jockey IS NOT DISTINCT FROM t.jockey AND k.field IS NOT DISTINCT FROM t.field AND k.d = t.d
