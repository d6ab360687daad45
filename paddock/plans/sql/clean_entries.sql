-- Cleaned, filtered and encoded current entries.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
n AS (SELECT
    "entry_id" AS "entry_id",
    "year" AS "year",
    "month" AS "month",
    "day" AS "day",
    CASE WHEN place IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE place END AS "place",
    "race_num" AS "race_num",
    CASE WHEN race_name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE race_name END AS "race_name",
    "class_cd" AS "class_cd",
    "track_cd" AS "track_cd",
    CASE WHEN field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE field END AS "field",
    CASE WHEN field_cond IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE field_cond END AS "field_cond",
    CASE WHEN weather IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE weather END AS "weather",
    "dist" AS "dist",
    "corner_cnt" AS "corner_cnt",
    "total_horses" AS "total_horses",
    CASE WHEN horse_name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE horse_name END AS "horse_name",
    CASE WHEN producer_name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE producer_name END AS "producer_name",
    CASE WHEN horse_father IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE horse_father END AS "horse_father",
    CASE WHEN horse_mother IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE horse_mother END AS "horse_mother",
    "dob" AS "dob",
    "age" AS "age",
    CASE WHEN sex IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE sex END AS "sex",
    "horse_num" AS "horse_num",
    CASE WHEN jockey IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE jockey END AS "jockey",
    CASE WHEN isnan("weight_carry") THEN NULL ELSE "weight_carry" END AS "weight_carry",
    "horse_weight" AS "horse_weight",
    "weight_change" AS "weight_change",
    "rank" AS "rank",
    CASE WHEN isnan("time") THEN NULL ELSE "time" END AS "time",
    CASE WHEN time_diff IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE time_diff END AS "time_diff",
    CASE WHEN isnan("last_3f") THEN NULL ELSE "last_3f" END AS "last_3f",
    CASE WHEN isnan("last_3f_diff") THEN NULL ELSE "last_3f_diff" END AS "last_3f_diff",
    CASE WHEN isnan("ave_3f") THEN NULL ELSE "ave_3f" END AS "ave_3f",
    "rank_corner1" AS "rank_corner1",
    "rank_corner2" AS "rank_corner2",
    "rank_corner3" AS "rank_corner3",
    CASE WHEN isnan("pci") THEN NULL ELSE "pci" END AS "pci",
    CASE WHEN isnan("pci3") THEN NULL ELSE "pci3" END AS "pci3",
    CASE WHEN isnan("rpci") THEN NULL ELSE "rpci" END AS "rpci",
    CASE WHEN leg_typ IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE leg_typ END AS "leg_typ",
    CASE WHEN isnan("prize") THEN NULL ELSE "prize" END AS "prize",
    "abnormal_code" AS "abnormal_code",
    CASE WHEN time_text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE time_text END AS "time_text",
    CASE WHEN race_code IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE race_code END AS "race_code",
    CASE WHEN isnan("win_odds") THEN NULL ELSE "win_odds" END AS "win_odds",
    "popularity" AS "popularity",
    "full_gate" AS "full_gate",
    CASE WHEN isnan("first_prize") THEN NULL ELSE "first_prize" END AS "first_prize",
    CASE WHEN post_time IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE post_time END AS "post_time",
    CASE WHEN isnan("standard_time") THEN NULL ELSE "standard_time" END AS "standard_time",
    CASE WHEN race_comment IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE race_comment END AS "race_comment",
    "bracket" AS "bracket",
    CASE WHEN blinker IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE blinker END AS "blinker",
    "finish_order" AS "finish_order",
    CASE WHEN owner_name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE owner_name END AS "owner_name",
    CASE WHEN date_text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>') THEN NULL ELSE date_text END AS "date_text",
    "delivered_at" AS "delivered_at"
  FROM cur),
f AS (SELECT * EXCLUDE (horse_name),
    horse_name AS horse_name_original,
    coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS horse_name,
    CAST(2000 + "year" AS VARCHAR) AS year_yyyy, lpad(CAST("month" AS VARCHAR), 2, '0') AS month_mm, lpad(CAST("day" AS VARCHAR), 2, '0') AS day_dd,
    CASE WHEN track_cd BETWEEN 10 AND 22 THEN 'grass' WHEN track_cd IN (23, 24, 25, 26, 29) THEN 'dirt' WHEN track_cd IN (27, 28) THEN 'sand' ELSE 'Unknown' END AS track_type,
    CAST(((2000 + "year") - CAST(substr(CAST(dob AS VARCHAR), 1, 4) AS INTEGER)) * 12 + ("month" - CAST(substr(CAST(dob AS VARCHAR), 5, 2) AS INTEGER)) AS DOUBLE) AS age_month
  FROM n WHERE (track_cd IS NULL OR track_cd NOT IN (51, 52, 53, 54, 55, 56, 57, 58, 59)) AND (abnormal_code IS NULL OR (abnormal_code = 0 AND NOT (coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false)))))
SELECT
  "entry_id",
  "year",
  "month",
  "day",
  CAST(dense_rank() OVER (ORDER BY coalesce("place", 'Nan')) - 1 AS INTEGER) AS "place",
  "race_num",
  CAST(dense_rank() OVER (ORDER BY coalesce("race_name", 'Nan')) - 1 AS INTEGER) AS "race_name",
  "class_cd",
  "track_cd",
  CAST(dense_rank() OVER (ORDER BY coalesce("field", 'Nan')) - 1 AS INTEGER) AS "field",
  CAST(dense_rank() OVER (ORDER BY coalesce("field_cond", 'Nan')) - 1 AS INTEGER) AS "field_cond",
  CAST(dense_rank() OVER (ORDER BY coalesce("weather", 'Nan')) - 1 AS INTEGER) AS "weather",
  "dist",
  "corner_cnt",
  CAST("total_horses" AS DOUBLE) AS "total_horses",
  CAST(dense_rank() OVER (ORDER BY coalesce("horse_name", 'Nan')) - 1 AS INTEGER) AS "horse_name",
  CAST(dense_rank() OVER (ORDER BY coalesce("producer_name", 'Nan')) - 1 AS INTEGER) AS "producer_name",
  CAST(dense_rank() OVER (ORDER BY coalesce("horse_father", 'Nan')) - 1 AS INTEGER) AS "horse_father",
  CAST(dense_rank() OVER (ORDER BY coalesce("horse_mother", 'Nan')) - 1 AS INTEGER) AS "horse_mother",
  CAST(dob AS VARCHAR) AS dob,
  "age",
  CAST(dense_rank() OVER (ORDER BY coalesce("sex", 'Nan')) - 1 AS INTEGER) AS "sex",
  "horse_num",
  CAST(dense_rank() OVER (ORDER BY coalesce("jockey", 'Nan')) - 1 AS INTEGER) AS "jockey",
  "weight_carry",
  "horse_weight",
  "weight_change",
  "rank",
  "time",
  CAST("time_diff" AS DOUBLE) AS "time_diff",
  "last_3f",
  "last_3f_diff",
  "ave_3f",
  "rank_corner1",
  "rank_corner2",
  "rank_corner3",
  "pci",
  "pci3",
  "rpci",
  CAST(dense_rank() OVER (ORDER BY coalesce("leg_typ", 'Nan')) - 1 AS INTEGER) AS "leg_typ",
  "prize",
  year_yyyy,
  month_mm,
  day_dd,
  horse_name_original,
  CAST(dense_rank() OVER (ORDER BY coalesce("track_type", 'Nan')) - 1 AS INTEGER) AS "track_type",
  age_month
FROM f
