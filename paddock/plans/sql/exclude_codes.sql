-- Rows not on jump courses; unknown course codes kept.
SELECT * FROM race_entries WHERE (track_cd IS NULL OR track_cd NOT IN (51, 52, 53, 54, 55, 56, 57, 58, 59))
