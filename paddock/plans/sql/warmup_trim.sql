-- Rows dated more than 360 days after the earliest race date.
SELECT * FROM race_entries WHERE make_date(2000 + "year", "month", "day") > (SELECT min(make_date(2000 + "year", "month", "day")) FROM race_entries) + 360
