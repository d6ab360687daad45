"""Constants of the racing preset: codes, markers, column lists.

Values here must stay exactly as written: they decide which rows are kept and
how columns are named in the training table.
"""

from __future__ import annotations

# Course codes of jump races, excluded from the training data.
EXCLUDED_TRACK_CODES = (51, 52, 53, 54, 55, 56, 57, 58, 59)

# Race-title markers of excluded classes (1-win class with a full-width digit and
# half-width kana, maiden, newcomer, handicap "H", steeplechase).  Matched as
# exact substrings: case, width and Unicode form matter.
EXCLUDED_RACE_MARKERS = ("１勝ｸﾗｽ", "未勝利", "新馬", "H", "障害")

# Text values read as missing when cleaning exports (the usual CSV NA tokens).
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>")

# Token written in place of a missing categorical value before encoding.
FILL_TOKEN = "Nan"

# Course code -> track type.  Inclusive ranges and single codes.
TRACK_TYPE_RULES = (
    ("grass", ((10, 22),)),
    ("dirt", ((23, 26), (29, 29))),
    ("sand", ((27, 28),)),
)
TRACK_TYPE_DEFAULT = "Unknown"

# Columns that together identify a horse (names are not unique).
HORSE_KEY_PARTS = ("horse_name", "producer_name", "horse_father", "horse_mother")

# Export columns the cleaning stage never uses.
UNUSED_EXPORT_COLUMNS = (
    "time_text", "race_code", "win_odds", "popularity", "abnormal_code", "full_gate",
    "first_prize", "post_time", "standard_time", "race_comment", "bracket", "blinker",
    "finish_order", "owner_name", "date_text",
)

# Date-part text columns and the saved original name: text, but not categories.
NON_CATEGORICAL_TEXT = ("year_yyyy", "month_mm", "day_dd", "horse_name_original")

# Categorical text columns of a raw export, in export order.
CATEGORICAL_COLUMNS = (
    "place", "race_name", "field", "field_cond", "weather", "horse_name",
    "producer_name", "horse_father", "horse_mother", "sex", "jockey", "leg_typ",
)

# Columns carried into each history slot p_<col>_<i>, in slot order.
HISTORY_COLUMNS = (
    "horse_name", "place", "total_horses", "horse_num", "rank", "field", "track_type",
    "dist", "field_cond", "weather", "time", "last_3f", "date", "class_cd", "jockey",
    "corner_cnt", "ave_3f", "track_cd", "time_diff", "weight_change", "month",
    "race_name", "rank_corner1", "rank_corner2", "rank_corner3", "rpci", "pci3",
    "leg_typ", "pci", "last_3f_diff", "weight_carry", "horse_weight", "age_month",
)

# Depth of the race history: slots 0 (previous race) to 9.
HISTORY_DEPTH = 10

# Trailing horizons in days (90 to 365 every 90 days) and the worst place counted.
HORIZONS = (90, 180, 270, 360)
TOP_PLACES = 3

# Warm-up: rows within this many days of the earliest date are trimmed.
WARMUP_DAYS = 360

# Entries kept per horse: the largest horse's count minus this margin.
CAP_MARGIN = 3

# Columns of the current race dropped from the training table at the end:
# results and post-race measures of the race being predicted, plus helpers.
FINAL_DROP_COLUMNS = (
    "order", "race_num", "last_3f_diff", "prize", "dob", "ave_3f", "time_diff", "time",
    "last_3f", "rpci", "pci3", "leg_typ", "pci", "age",
)

# Columns of an entry that are recorded during or after its race.  The weights belong to
# them: they stay empty for a horse that did not finish.
RESULT_COLUMNS = (
    "rank", "time", "time_diff", "last_3f", "last_3f_diff", "ave_3f", "rank_corner1",
    "rank_corner2", "rank_corner3", "pci", "pci3", "rpci", "leg_typ", "prize", "time_text",
    "race_comment", "finish_order", "horse_weight", "weight_change", "standard_time",
)

# Roles in the training table's feature catalog.
ID_COLUMNS = ("entry_id", "horse_name_original", "race_key", "date", "year_yyyy", "month_mm", "day_dd")
LABEL_COLUMNS = ("rank",)
POST_RACE_COLUMNS = ("rank_corner1", "rank_corner2", "rank_corner3")
