-- Compact keys (venue coded) shared by different races.
WITH pc AS (SELECT place, dense_rank() OVER (ORDER BY place) - 1 AS code FROM (SELECT DISTINCT coalesce(place, 'Nan') AS place FROM race_entries)),
races AS (SELECT DISTINCT "year", "month", "day", place, race_num FROM race_entries),
keyed AS (SELECT CAST(r."year" AS VARCHAR) || lpad(CAST(r."month" AS VARCHAR), 2, '0') || CAST(r."day" AS VARCHAR) || CAST(pc.code AS VARCHAR) || lpad(CAST(r.race_num AS VARCHAR), 2, '0') AS race_key FROM races r LEFT JOIN pc ON coalesce(r.place, 'Nan') = pc.place)
SELECT race_key, count(*) AS races FROM keyed GROUP BY race_key HAVING count(*) > 1
