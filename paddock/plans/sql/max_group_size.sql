-- Most rows of one horse key.
SELECT CAST(max(n) AS BIGINT) AS max_rows FROM (SELECT coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS k, count(*) AS n FROM race_entries GROUP BY k)
