-- Horse-date pairs with more than one current entry.
WITH cur AS (
  SELECT * FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC) = 1
)
SELECT coalesce(horse_name, 'Nan') || coalesce(producer_name, 'Nan') || coalesce(horse_father, 'Nan') || coalesce(horse_mother, 'Nan') AS horse_key, make_date(2000 + "year", "month", "day") AS date, count(*) AS entries FROM cur GROUP BY ALL HAVING count(*) > 1
