"""Jobs on delivered entries: current versions, checks, filters and column steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import columns, encoding, filters, validation
from paddock.plans.common import current, entries
from paddock.racing import HISTORY_COLUMNS, UNUSED_EXPORT_COLUMNS
from paddock.session import work_path


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry_id: its latest delivered version, every column unchanged."""
    return current(spark, folder)


def quarantine_entries(df: DataFrame, quarantine_path: str | None = None, clean_path: str | None = None) -> DataFrame:
    """Failing rows with reasons; written to ``quarantine_path`` and passing rows to ``clean_path`` when given."""
    passed, failed = validation.split_entries(df)
    failed = failed.select("entry_id", "delivered_at", "reasons", *[c for c in df.columns if c not in ("entry_id", "delivered_at")])
    if quarantine_path:
        failed.write.mode("errorifexists").parquet(quarantine_path)
    if clean_path:
        passed.write.mode("errorifexists").parquet(clean_path)
    return failed.select("entry_id", "delivered_at", "reasons")


def entry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows failing a check, with reasons; repeated rows repeat.

    The failing rows are written in full to a quarantine table below the
    session's shared work folder, the passing rows to a clean table beside it,
    and the quarantine table is returned as (entry_id, delivered_at, reasons).
    """
    base = work_path(spark, "entry_validation")
    quarantine_entries(entries(spark, folder), f"{base}/quarantine", f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine").select("entry_id", "delivered_at", "reasons")


def exclude_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows not run on a jump course; an unknown course code is kept."""
    return filters.exclude_codes(entries(spark, folder))


def pattern_flag(spark: SparkSession, folder: str) -> DataFrame:
    """delete_flg = 1 when the race title holds an excluded class marker."""
    return filters.pattern_flag(entries(spark, folder)).select("entry_id", "delivered_at", "race_name", "delete_flg")


def status_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with unknown status, or normal status on an unflagged race."""
    return filters.status_filter(entries(spark, folder))


def warmup_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dated more than the warm-up days after the table's earliest race."""
    return filters.warmup_trim(entries(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The export without the columns the cleaning stage never uses."""
    return columns.drop_columns(entries(spark, folder), UNUSED_EXPORT_COLUMNS)


def select_affixed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history columns of each row as slot 0: ``p_<col>_0``."""
    df = entries(spark, folder)
    cols = [c for c in HISTORY_COLUMNS if c in df.columns]
    return columns.select_affixed(df, cols, "p_", "_0")


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and field size as doubles, birth date as text, after the entry filters."""
    kept = filters.usable_entries(entries(spark, folder))
    typed = columns.cast_columns(kept, {"time_diff": "double", "total_horses": "double", "dob": "string"}, ("", "NA"))
    return typed.select("entry_id", "delivered_at", "time_diff", "total_horses", "dob")


def fill_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column with nulls written as ``Nan``."""
    return encoding.fill_categoricals(entries(spark, folder))
