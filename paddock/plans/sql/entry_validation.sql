-- Delivered rows failing a check, with reasons.
SELECT entry_id, delivered_at, reasons FROM (SELECT entry_id, delivered_at, concat_ws(';',
    CASE WHEN try_cast(printf('%04d-%02d-%02d', 2000 + "year", "month", "day") AS DATE) IS NULL THEN 'bad_date' END,
    CASE WHEN horse_name IS NULL OR horse_father IS NULL OR horse_mother IS NULL OR place IS NULL OR race_num IS NULL THEN 'missing_key' END,
    CASE WHEN "rank" IS NOT NULL AND NOT coalesce(regexp_full_match(time_diff, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_time_diff' END,
    CASE WHEN dob IS NOT NULL AND (NOT regexp_full_match(CAST(dob AS VARCHAR), '[0-9]{8}') OR try_strptime(CAST(dob AS VARCHAR), '%Y%m%d') IS NULL) THEN 'bad_dob' END) AS reasons FROM race_entries) WHERE reasons <> ''
