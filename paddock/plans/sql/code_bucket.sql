-- Track type from the course code.
SELECT entry_id, delivered_at, track_cd, CASE WHEN track_cd BETWEEN 10 AND 22 THEN 'grass' WHEN track_cd IN (23, 24, 25, 26, 29) THEN 'dirt' WHEN track_cd IN (27, 28) THEN 'sand' ELSE 'Unknown' END AS track_type FROM race_entries
