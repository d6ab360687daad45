-- The dictionary of the categorical columns.
WITH v AS (
  SELECT 'place' AS column_name, coalesce(place, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'race_name' AS column_name, coalesce(race_name, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'field' AS column_name, coalesce(field, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'field_cond' AS column_name, coalesce(field_cond, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'weather' AS column_name, coalesce(weather, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'horse_name' AS column_name, coalesce(horse_name, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'producer_name' AS column_name, coalesce(producer_name, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'horse_father' AS column_name, coalesce(horse_father, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'horse_mother' AS column_name, coalesce(horse_mother, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'sex' AS column_name, coalesce(sex, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'jockey' AS column_name, coalesce(jockey, 'Nan') AS value FROM race_entries
  UNION
  SELECT 'leg_typ' AS column_name, coalesce(leg_typ, 'Nan') AS value FROM race_entries
)
SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v
