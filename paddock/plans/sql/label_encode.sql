-- Codes: number of distinct column values sorting before the value.
SELECT entry_id, delivered_at, CAST(dense_rank() OVER (ORDER BY coalesce(place, 'Nan')) - 1 AS INTEGER) AS place, CAST(dense_rank() OVER (ORDER BY coalesce(race_name, 'Nan')) - 1 AS INTEGER) AS race_name, CAST(dense_rank() OVER (ORDER BY coalesce(field, 'Nan')) - 1 AS INTEGER) AS field, CAST(dense_rank() OVER (ORDER BY coalesce(field_cond, 'Nan')) - 1 AS INTEGER) AS field_cond, CAST(dense_rank() OVER (ORDER BY coalesce(weather, 'Nan')) - 1 AS INTEGER) AS weather, CAST(dense_rank() OVER (ORDER BY coalesce(horse_name, 'Nan')) - 1 AS INTEGER) AS horse_name, CAST(dense_rank() OVER (ORDER BY coalesce(producer_name, 'Nan')) - 1 AS INTEGER) AS producer_name, CAST(dense_rank() OVER (ORDER BY coalesce(horse_father, 'Nan')) - 1 AS INTEGER) AS horse_father, CAST(dense_rank() OVER (ORDER BY coalesce(horse_mother, 'Nan')) - 1 AS INTEGER) AS horse_mother, CAST(dense_rank() OVER (ORDER BY coalesce(sex, 'Nan')) - 1 AS INTEGER) AS sex, CAST(dense_rank() OVER (ORDER BY coalesce(jockey, 'Nan')) - 1 AS INTEGER) AS jockey, CAST(dense_rank() OVER (ORDER BY coalesce(leg_typ, 'Nan')) - 1 AS INTEGER) AS leg_typ FROM race_entries
