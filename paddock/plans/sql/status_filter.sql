-- Unknown status, or normal status on an unflagged race.
SELECT * FROM race_entries WHERE (abnormal_code IS NULL OR (abnormal_code = 0 AND NOT (coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false))))
