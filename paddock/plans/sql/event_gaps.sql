-- Day gaps between consecutive earlier races.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
),
k AS (SELECT entry_id, coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS hk, make_date(2000 + "year", "month", "day") AS d, "rank", prize FROM cur)
SELECT entry_id, CAST(datediff('day', lag(d, 1) OVER w, d) AS INTEGER) AS p_days_0, CAST(datediff('day', lag(d, 2) OVER w, lag(d, 1) OVER w) AS INTEGER) AS p_days_1, CAST(datediff('day', lag(d, 3) OVER w, lag(d, 2) OVER w) AS INTEGER) AS p_days_2, CAST(datediff('day', lag(d, 4) OVER w, lag(d, 3) OVER w) AS INTEGER) AS p_days_3, CAST(datediff('day', lag(d, 5) OVER w, lag(d, 4) OVER w) AS INTEGER) AS p_days_4, CAST(datediff('day', lag(d, 6) OVER w, lag(d, 5) OVER w) AS INTEGER) AS p_days_5, CAST(datediff('day', lag(d, 7) OVER w, lag(d, 6) OVER w) AS INTEGER) AS p_days_6, CAST(datediff('day', lag(d, 8) OVER w, lag(d, 7) OVER w) AS INTEGER) AS p_days_7, CAST(datediff('day', lag(d, 9) OVER w, lag(d, 8) OVER w) AS INTEGER) AS p_days_8, CAST(datediff('day', lag(d, 10) OVER w, lag(d, 9) OVER w) AS INTEGER) AS p_days_9 FROM k WINDOW w AS (PARTITION BY hk ORDER BY d, entry_id)
