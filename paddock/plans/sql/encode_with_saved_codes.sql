-- Categories coded with the stored dictionary; unknown values null.
WITH e AS (SELECT *, CASE WHEN track_cd BETWEEN 10 AND 22 THEN 'grass' WHEN track_cd IN (23, 24, 25, 26, 29) THEN 'dirt' WHEN track_cd IN (27, 28) THEN 'sand' ELSE 'Unknown' END AS track_type FROM race_entries),
d AS (SELECT DISTINCT column_name, value, code FROM category_codes)
SELECT entry_id, delivered_at, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'place' AND d.value = coalesce(e.place, 'Nan')) AS place, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'field' AND d.value = coalesce(e.field, 'Nan')) AS field, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'field_cond' AND d.value = coalesce(e.field_cond, 'Nan')) AS field_cond, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'weather' AND d.value = coalesce(e.weather, 'Nan')) AS weather, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'sex' AND d.value = coalesce(e.sex, 'Nan')) AS sex, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'leg_typ' AND d.value = coalesce(e.leg_typ, 'Nan')) AS leg_typ, (SELECT CAST(min(code) AS INTEGER) FROM d WHERE d.column_name = 'track_type' AND d.value = coalesce(e.track_type, 'Nan')) AS track_type FROM e
