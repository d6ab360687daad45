WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) AS version FROM race_entries
), entries AS (
  SELECT entry_id, make_date(2000 + year, month, day) AS date, place, race_num, rank,
    [CASE WHEN x IS NULL OR x IN ('', 'NA') THEN 'Nan' ELSE x END FOR x IN [horse_name, producer_name, horse_father, horse_mother]] AS horse
  FROM versions WHERE version = 1
), runners AS (
  SELECT date, place, race_num, horse, min(rank) AS rank FROM entries GROUP BY ALL
), form AS (
  SELECT r.date, r.place, r.race_num, r.horse, count(e.rank) AS starts, count(*) FILTER (e.rank = 1) AS wins
  FROM runners r LEFT JOIN runners e ON r.horse = e.horse AND e.date BETWEEN r.date - 359 AND r.date - 1
  GROUP BY ALL
), totals AS (
  SELECT a.date, a.place, a.race_num, a.horse, a.starts, a.wins, count(b.horse) AS opponents, coalesce(sum(b.starts), 0) AS opponent_starts,
    coalesce(sum(b.wins), 0) AS opponent_wins, coalesce(max(b.wins), 0) AS best_opponent_wins, count(*) FILTER (b.wins > a.wins) AS opponents_ahead
  FROM form a LEFT JOIN form b ON a.date = b.date AND a.place = b.place AND a.race_num = b.race_num AND a.horse <> b.horse
  GROUP BY ALL
)
SELECT entry_id, starts, wins, opponents, opponent_starts::BIGINT AS opponent_starts, opponent_wins::BIGINT AS opponent_wins, best_opponent_wins, opponents_ahead
FROM entries JOIN totals USING (date, place, race_num, horse)
