-- Early and late race slices appended by name.
SELECT entry_id, place, "rank", NULL::DOUBLE AS "time" FROM race_entries WHERE race_num <= 6
UNION ALL
SELECT entry_id, place, NULL::INTEGER AS "rank", "time" FROM race_entries WHERE race_num > 6
