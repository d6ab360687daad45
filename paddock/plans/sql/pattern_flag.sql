-- delete_flg: race title holds an excluded class marker.
SELECT entry_id, delivered_at, race_name, CAST((coalesce(contains(race_name, '１勝ｸﾗｽ') OR contains(race_name, '未勝利') OR contains(race_name, '新馬') OR contains(race_name, 'H') OR contains(race_name, '障害'), false)) AS INTEGER) AS delete_flg FROM race_entries
