"""Row filters of the cleaning and training stages."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import epoch_day, race_date
from paddock.functions.text import contains_any
from paddock.racing import EXCLUDED_RACE_MARKERS, EXCLUDED_TRACK_CODES, WARMUP_DAYS


def not_in_codes(col: str, codes: Iterable[int]) -> Column:
    """True unless the value is one of ``codes``; a null value is kept."""
    return ~F.coalesce(F.col(col).isin(list(codes)), F.lit(False))


def exclude_codes(df: DataFrame, col: str = "track_cd", codes: Iterable[int] = EXCLUDED_TRACK_CODES) -> DataFrame:
    """Drop rows whose code is listed; rows with an unknown code stay."""
    return df.where(not_in_codes(col, codes))


def marker_flag(col: str = "race_name", markers: Iterable[str] = EXCLUDED_RACE_MARKERS) -> Column:
    """1 when the text contains any marker, else 0 (null text included)."""
    return contains_any(col, markers).cast("int")


def pattern_flag(df: DataFrame, col: str = "race_name", markers: Iterable[str] = EXCLUDED_RACE_MARKERS, out: str = "delete_flg") -> DataFrame:
    return df.withColumn(out, marker_flag(col, markers))


def status_ok(status: str = "abnormal_code", name: str = "race_name", markers: Iterable[str] = EXCLUDED_RACE_MARKERS) -> Column:
    """Unknown status, or normal status (0) on a race without an excluded marker."""
    flagged = contains_any(name, markers)
    return F.col(status).isNull() | ((F.col(status) == 0) & ~flagged)


def status_filter(df: DataFrame, status: str = "abnormal_code", name: str = "race_name", markers: Iterable[str] = EXCLUDED_RACE_MARKERS) -> DataFrame:
    return df.where(status_ok(status, name, markers))


def usable_entries(df: DataFrame) -> DataFrame:
    """Entries of the cleaning stage: no jump course and a usable status."""
    return df.where(not_in_codes("track_cd", EXCLUDED_TRACK_CODES) & status_ok())


def warmup_trim(df: DataFrame, date: Column | str | None = None, days: int = WARMUP_DAYS, start=None) -> DataFrame:
    """Keep rows dated strictly later than the earliest date plus ``days``.

    The earliest date is taken over the whole input unless ``start`` pins it
    (a ``datetime.date``), which keeps daily appends consistent with the table
    they extend.
    """
    d = race_date() if date is None else (F.col(date) if isinstance(date, str) else date)
    if start is None:
        start = df.select(F.min(d).alias("d0")).first()["d0"]
        if start is None:
            return df.limit(0)
    return df.where(epoch_day(d) > epoch_day(F.lit(start)) + F.lit(days))
