-- Jockey-surface placings of each current entry, as an inequality join.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
p AS (SELECT entry_id, delivered_at, jockey, field, make_date(2000 + "year", "month", "day") AS d, "rank" FROM cur),
r AS (SELECT jockey, field, d, "rank" FROM p WHERE "rank" IN (1, 2, 3))
SELECT a.entry_id, any_value(a.jockey) AS jockey, any_value(a.field) AS field, any_value(a.d) AS date,
  count(r."rank") FILTER (WHERE r."rank" = 1 AND r.d > a.d - 90) AS jockey_field_rank1_last90D,
  count(r."rank") FILTER (WHERE r."rank" = 1 AND r.d > a.d - 180) AS jockey_field_rank1_last180D,
  count(r."rank") FILTER (WHERE r."rank" = 1 AND r.d > a.d - 270) AS jockey_field_rank1_last270D,
  count(r."rank") FILTER (WHERE r."rank" = 1 AND r.d > a.d - 360) AS jockey_field_rank1_last360D,
  count(r."rank") FILTER (WHERE r."rank" = 2 AND r.d > a.d - 90) AS jockey_field_rank2_last90D,
  count(r."rank") FILTER (WHERE r."rank" = 2 AND r.d > a.d - 180) AS jockey_field_rank2_last180D,
  count(r."rank") FILTER (WHERE r."rank" = 2 AND r.d > a.d - 270) AS jockey_field_rank2_last270D,
  count(r."rank") FILTER (WHERE r."rank" = 2 AND r.d > a.d - 360) AS jockey_field_rank2_last360D,
  count(r."rank") FILTER (WHERE r."rank" = 3 AND r.d > a.d - 90) AS jockey_field_rank3_last90D,
  count(r."rank") FILTER (WHERE r."rank" = 3 AND r.d > a.d - 180) AS jockey_field_rank3_last180D,
  count(r."rank") FILTER (WHERE r."rank" = 3 AND r.d > a.d - 270) AS jockey_field_rank3_last270D,
  count(r."rank") FILTER (WHERE r."rank" = 3 AND r.d > a.d - 360) AS jockey_field_rank3_last360D
FROM p a LEFT JOIN r ON a.jockey = r.jockey AND a.field = r.field AND r.d < a.d AND r.d > a.d - 360 GROUP BY a.entry_id
