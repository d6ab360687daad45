-- History columns as slot 0.
SELECT "horse_name" AS p_horse_name_0, "place" AS p_place_0, "total_horses" AS p_total_horses_0, "horse_num" AS p_horse_num_0, "rank" AS p_rank_0, "field" AS p_field_0, "dist" AS p_dist_0, "field_cond" AS p_field_cond_0, "weather" AS p_weather_0, "time" AS p_time_0, "last_3f" AS p_last_3f_0, "class_cd" AS p_class_cd_0, "jockey" AS p_jockey_0, "corner_cnt" AS p_corner_cnt_0, "ave_3f" AS p_ave_3f_0, "track_cd" AS p_track_cd_0, "time_diff" AS p_time_diff_0, "weight_change" AS p_weight_change_0, "month" AS p_month_0, "race_name" AS p_race_name_0, "rank_corner1" AS p_rank_corner1_0, "rank_corner2" AS p_rank_corner2_0, "rank_corner3" AS p_rank_corner3_0, "rpci" AS p_rpci_0, "pci3" AS p_pci3_0, "leg_typ" AS p_leg_typ_0, "pci" AS p_pci_0, "last_3f_diff" AS p_last_3f_diff_0, "weight_carry" AS p_weight_carry_0, "horse_weight" AS p_horse_weight_0 FROM race_entries
