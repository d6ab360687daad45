"""Small made-up race-entry rows for unit tests; every value is invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.tables import RACE_ENTRY_SCHEMA

DEFAULTS = {
    "year": 19, "month": 1, "day": 5, "place": "v1", "race_num": 1, "race_name": "cup",
    "class_cd": 5, "track_cd": 12, "field": "芝", "field_cond": "良", "weather": "晴", "dist": 1600,
    "corner_cnt": 4, "total_horses": 10, "horse_name": "h", "producer_name": "p", "horse_father": "f",
    "horse_mother": "m", "dob": 20150430, "age": 4, "sex": "牡", "horse_num": 1, "jockey": "j",
    "weight_carry": 55.0, "horse_weight": 480, "weight_change": 0, "rank": 5, "time": 95.0,
    "time_diff": "0.5", "last_3f": 34.0, "last_3f_diff": 0.1, "ave_3f": 36.0, "rank_corner1": 3,
    "rank_corner2": 3, "rank_corner3": 3, "pci": 50.0, "pci3": 50.0, "rpci": 50.0, "leg_typ": "先行",
    "prize": 0.0, "abnormal_code": 0, "delivered_at": dt.datetime(2019, 1, 5, 18, 0),
}


def entries(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Entries with the export schema; unspecified columns take defaults, ids count from 1."""
    out = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "entry_id": i + 1, **r}
        out.append(tuple(full.get(f.name) for f in RACE_ENTRY_SCHEMA.fields))
    return spark.createDataFrame(out, RACE_ENTRY_SCHEMA)


def on_day(n: int) -> dict:
    """Date parts of day ``n`` counted from 2015-01-01."""
    d = dt.date(2015, 1, 1) + dt.timedelta(days=n)
    return {"year": d.year - 2000, "month": d.month, "day": d.day}
