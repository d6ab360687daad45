"""Row checks that decide whether the cleaning stage can use a delivered entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import is_calendar_date, is_yyyymmdd
from paddock.functions.text import is_decimal_text

# Columns that must be present for a row to key a horse and a race.
REQUIRED_KEY_COLUMNS = ("horse_name", "horse_father", "horse_mother", "place", "race_num")


def check_reasons() -> Column:
    """Failed checks joined by ';' in a fixed order; empty text when all pass.

    bad_date: (2000 + year, month, day) is no calendar date.
    missing_key: a horse or race key column is null.
    bad_time_diff: a finished horse (rank set) whose margin is not decimal text.
    bad_dob: a birth date present but not a valid yyyyMMdd date.
    """
    missing = None
    for c in REQUIRED_KEY_COLUMNS:
        part = F.col(c).isNull()
        missing = part if missing is None else missing | part
    checks = [
        ("bad_date", ~is_calendar_date()),
        ("missing_key", missing),
        ("bad_time_diff", F.col("rank").isNotNull() & ~is_decimal_text("time_diff")),
        ("bad_dob", F.col("dob").isNotNull() & ~is_yyyymmdd("dob")),
    ]
    return F.concat_ws(";", *[F.when(cond, F.lit(name)) for name, cond in checks])


def split_entries(df: DataFrame, out: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """``(passed, failed)``: passing rows unchanged, failing rows with their reasons."""
    marked = df.withColumn(out, check_reasons())
    passed = marked.where(F.col(out) == "").drop(out)
    failed = marked.where(F.col(out) != "")
    return passed, failed
