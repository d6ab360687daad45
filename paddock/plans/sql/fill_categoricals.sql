-- Text nulls written as Nan.
SELECT "entry_id", "year", "month", "day", coalesce(place, 'Nan') AS place, "race_num", coalesce(race_name, 'Nan') AS race_name, "class_cd", "track_cd", coalesce(field, 'Nan') AS field, coalesce(field_cond, 'Nan') AS field_cond, coalesce(weather, 'Nan') AS weather, "dist", "corner_cnt", "total_horses", coalesce(horse_name, 'Nan') AS horse_name, coalesce(producer_name, 'Nan') AS producer_name, coalesce(horse_father, 'Nan') AS horse_father, coalesce(horse_mother, 'Nan') AS horse_mother, "dob", "age", coalesce(sex, 'Nan') AS sex, "horse_num", coalesce(jockey, 'Nan') AS jockey, "weight_carry", "horse_weight", "weight_change", "rank", "time", coalesce(time_diff, 'Nan') AS time_diff, "last_3f", "last_3f_diff", "ave_3f", "rank_corner1", "rank_corner2", "rank_corner3", "pci", "pci3", "rpci", coalesce(leg_typ, 'Nan') AS leg_typ, "prize", "abnormal_code", coalesce(time_text, 'Nan') AS time_text, coalesce(race_code, 'Nan') AS race_code, "win_odds", "popularity", "full_gate", "first_prize", coalesce(post_time, 'Nan') AS post_time, "standard_time", coalesce(race_comment, 'Nan') AS race_comment, "bracket", coalesce(blinker, 'Nan') AS blinker, "finish_order", coalesce(owner_name, 'Nan') AS owner_name, coalesce(date_text, 'Nan') AS date_text, "delivered_at" FROM race_entries
