WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) AS version FROM race_entries
), entries AS (
  SELECT entry_id, make_date(2000 + year, month, day) AS date, place, race_num, rank,
    [CASE WHEN x IS NULL OR x IN ('', 'NA') THEN 'Nan' ELSE x END FOR x IN [horse_name, producer_name, horse_father, horse_mother]] AS horse
  FROM versions WHERE version = 1
), runners AS (
  SELECT date, place, race_num, horse, min(rank) AS rank FROM entries GROUP BY ALL
), pairs AS (
  SELECT a.date, a.place, a.race_num, a.horse, b.horse AS other, a.rank, b.rank AS other_rank
  FROM runners a JOIN runners b ON a.date = b.date AND a.place = b.place AND a.race_num = b.race_num AND a.horse <> b.horse
), met AS (
  SELECT p.date, p.place, p.race_num, p.horse, p.other, count(q.date) AS meetings,
    count(*) FILTER (q.rank < q.other_rank) AS ahead, count(*) FILTER (q.rank > q.other_rank) AS behind
  FROM pairs p LEFT JOIN pairs q ON p.horse = q.horse AND p.other = q.other AND q.date < p.date
  GROUP BY ALL
), totals AS (
  SELECT date, place, race_num, horse, count(*) AS opponents, count(*) FILTER (meetings > 0) AS opponents_met,
    sum(meetings) AS meetings, sum(ahead) AS times_ahead, sum(behind) AS times_behind
  FROM met GROUP BY ALL
)
SELECT entry_id, coalesce(opponents, 0)::BIGINT AS opponents, coalesce(opponents_met, 0)::BIGINT AS opponents_met,
  coalesce(meetings, 0)::BIGINT AS meetings, coalesce(times_ahead, 0)::BIGINT AS times_ahead, coalesce(times_behind, 0)::BIGINT AS times_behind
FROM entries LEFT JOIN totals USING (date, place, race_num, horse)
