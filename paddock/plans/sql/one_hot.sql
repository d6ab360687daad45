-- Place indicators.
SELECT entry_id, delivered_at, CASE WHEN "rank" = 1 THEN 1 ELSE 0 END AS rank_1, CASE WHEN "rank" = 2 THEN 1 ELSE 0 END AS rank_2, CASE WHEN "rank" = 3 THEN 1 ELSE 0 END AS rank_3 FROM race_entries
