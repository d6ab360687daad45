"""Readers for the race tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RACE_ENTRIES = "race_entries"
COLUMN_MAPPING = "column_mapping"
CATEGORY_CODES = "category_codes"

# Delivered export schema, in export order.
RACE_ENTRY_SCHEMA = T.StructType([
    T.StructField(name, dtype)
    for name, dtype in [
        ("entry_id", T.LongType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
        ("day", T.IntegerType()), ("place", T.StringType()), ("race_num", T.IntegerType()),
        ("race_name", T.StringType()), ("class_cd", T.IntegerType()), ("track_cd", T.IntegerType()),
        ("field", T.StringType()), ("field_cond", T.StringType()), ("weather", T.StringType()),
        ("dist", T.IntegerType()), ("corner_cnt", T.IntegerType()), ("total_horses", T.IntegerType()),
        ("horse_name", T.StringType()), ("producer_name", T.StringType()), ("horse_father", T.StringType()),
        ("horse_mother", T.StringType()), ("dob", T.LongType()), ("age", T.IntegerType()),
        ("sex", T.StringType()), ("horse_num", T.IntegerType()), ("jockey", T.StringType()),
        ("weight_carry", T.DoubleType()), ("horse_weight", T.IntegerType()), ("weight_change", T.IntegerType()),
        ("rank", T.IntegerType()), ("time", T.DoubleType()), ("time_diff", T.StringType()),
        ("last_3f", T.DoubleType()), ("last_3f_diff", T.DoubleType()), ("ave_3f", T.DoubleType()),
        ("rank_corner1", T.IntegerType()), ("rank_corner2", T.IntegerType()), ("rank_corner3", T.IntegerType()),
        ("pci", T.DoubleType()), ("pci3", T.DoubleType()), ("rpci", T.DoubleType()),
        ("leg_typ", T.StringType()), ("prize", T.DoubleType()), ("abnormal_code", T.IntegerType()),
        ("time_text", T.StringType()), ("race_code", T.StringType()), ("win_odds", T.DoubleType()),
        ("popularity", T.IntegerType()), ("full_gate", T.IntegerType()), ("first_prize", T.DoubleType()),
        ("post_time", T.StringType()), ("standard_time", T.DoubleType()), ("race_comment", T.StringType()),
        ("bracket", T.IntegerType()), ("blinker", T.StringType()), ("finish_order", T.IntegerType()),
        ("owner_name", T.StringType()), ("date_text", T.StringType()), ("delivered_at", T.TimestampNTZType()),
    ]
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def race_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RACE_ENTRIES)


def column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COLUMN_MAPPING)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_CODES)
