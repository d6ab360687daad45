-- Age in months from birth year and month.
SELECT entry_id, delivered_at, CAST(((2000 + "year") - CAST(substr(CAST(dob AS VARCHAR), 1, 4) AS INTEGER)) * 12 + ("month" - CAST(substr(CAST(dob AS VARCHAR), 5, 2) AS INTEGER)) AS DOUBLE) AS age_month FROM race_entries
