-- Strict casts after the entry filters.
SELECT entry_id, delivered_at,
  CAST(CASE WHEN time_diff IN ('', 'NA') THEN NULL ELSE time_diff END AS DOUBLE) AS time_diff,
  CAST(total_horses AS DOUBLE) AS total_horses,
  CAST(dob AS VARCHAR) AS dob
FROM race_entries WHERE (track_cd IS NULL OR track_cd NOT IN (51, 52, 53, 54, 55, 56, 57, 58, 59)) AND (abnormal_code IS NULL OR (abnormal_code = 0 AND NOT (coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false))))
