-- The type line of the delivered entries.
SELECT CAST(1 AS INTEGER) AS position, 'entry_id' AS column_name, CASE WHEN count("entry_id") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'year' AS column_name, CASE WHEN count("year") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'month' AS column_name, CASE WHEN count("month") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'day' AS column_name, CASE WHEN count("day") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'place' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'race_num' AS column_name, CASE WHEN count("race_num") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'race_name' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'class_cd' AS column_name, CASE WHEN count("class_cd") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'track_cd' AS column_name, CASE WHEN count("track_cd") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'field' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'field_cond' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'weather' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'dist' AS column_name, CASE WHEN count("dist") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'corner_cnt' AS column_name, CASE WHEN count("corner_cnt") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'total_horses' AS column_name, CASE WHEN count("total_horses") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'horse_name' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'producer_name' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'horse_father' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'horse_mother' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'dob' AS column_name, CASE WHEN count("dob") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'age' AS column_name, CASE WHEN count("age") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'sex' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'horse_num' AS column_name, CASE WHEN count("horse_num") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'jockey' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'weight_carry' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'horse_weight' AS column_name, CASE WHEN count("horse_weight") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'weight_change' AS column_name, CASE WHEN count("weight_change") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'rank' AS column_name, CASE WHEN count("rank") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'time' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'time_diff' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'last_3f' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'last_3f_diff' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'ave_3f' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'rank_corner1' AS column_name, CASE WHEN count("rank_corner1") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'rank_corner2' AS column_name, CASE WHEN count("rank_corner2") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'rank_corner3' AS column_name, CASE WHEN count("rank_corner3") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'pci' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'pci3' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'rpci' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'leg_typ' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(41 AS INTEGER) AS position, 'prize' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(42 AS INTEGER) AS position, 'abnormal_code' AS column_name, CASE WHEN count("abnormal_code") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(43 AS INTEGER) AS position, 'time_text' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(44 AS INTEGER) AS position, 'race_code' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(45 AS INTEGER) AS position, 'win_odds' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(46 AS INTEGER) AS position, 'popularity' AS column_name, CASE WHEN count("popularity") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(47 AS INTEGER) AS position, 'full_gate' AS column_name, CASE WHEN count("full_gate") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(48 AS INTEGER) AS position, 'first_prize' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(49 AS INTEGER) AS position, 'post_time' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(50 AS INTEGER) AS position, 'standard_time' AS column_name, 'float64' AS type_name
UNION ALL
SELECT CAST(51 AS INTEGER) AS position, 'race_comment' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(52 AS INTEGER) AS position, 'bracket' AS column_name, CASE WHEN count("bracket") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(53 AS INTEGER) AS position, 'blinker' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(54 AS INTEGER) AS position, 'finish_order' AS column_name, CASE WHEN count("finish_order") < count(*) THEN 'Int64' ELSE 'int64' END AS type_name FROM race_entries
UNION ALL
SELECT CAST(55 AS INTEGER) AS position, 'owner_name' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(56 AS INTEGER) AS position, 'date_text' AS column_name, 'object' AS type_name
UNION ALL
SELECT CAST(57 AS INTEGER) AS position, 'delivered_at' AS column_name, 'object' AS type_name
