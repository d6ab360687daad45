-- Places per jockey, surface and day.
SELECT jockey, field, make_date(2000 + "year", "month", "day") AS date, CAST(count(*) FILTER (WHERE "rank" = 1) AS BIGINT) AS rank_1, CAST(count(*) FILTER (WHERE "rank" = 2) AS BIGINT) AS rank_2, CAST(count(*) FILTER (WHERE "rank" = 3) AS BIGINT) AS rank_3 FROM race_entries GROUP BY ALL
