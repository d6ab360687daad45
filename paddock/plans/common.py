"""Inputs shared by the jobs: the delivered entries, their current versions, keys and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import race_date
from paddock.functions.keys import horse_key
from paddock.functions.text import as_col, fill_null, null_if_missing
from paddock.operators.filters import usable_entries
from paddock.operators.history import is_hot
from paddock.operators.versions import current_entries as latest_entries
from paddock.racing import FILL_TOKEN, HORSE_KEY_PARTS
from paddock.sources import tables

# Text parts read as missing when the horse key is built for history and counts.
KEY_MISSING_TOKENS = ("", "NA")


def entries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered export rows, as stored."""
    return tables.race_entries(spark, folder)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each entry."""
    return latest_entries(entries(spark, folder))


def stored_horse_key() -> Column:
    """Horse key from the parts as stored; only a null part is read as ``Nan``."""
    return horse_key(FILL_TOKEN)


def loose_horse_key() -> Column:
    """Horse key where a null, empty or ``NA`` part is read as ``Nan``.

    A separator keeps horses apart whose joined names would be equal.
    """
    return F.concat_ws("\x1f", *(fill_null(null_if_missing(c, KEY_MISSING_TOKENS), FILL_TOKEN) for c in HORSE_KEY_PARTS))


def with_date(df: DataFrame, out: str = "date") -> DataFrame:
    return df.withColumn(out, race_date())


def keyed(df: DataFrame, key: Column | None = None, out: str = "horse_key") -> DataFrame:
    """Entries with ``horse_key`` and ``date`` columns."""
    return df.withColumn(out, stored_horse_key() if key is None else as_col(key)).withColumn("date", race_date())


def usable_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current entries that pass the course and status filters."""
    return usable_entries(current(spark, folder))




def hot_horses(spark: SparkSession, folder: str, key: Column | None = None) -> bool:
    """True when some horse holds more delivered rows than one task should sort.

    Delivered rows bound current rows from above, so the check scans only the
    key columns of the stored table, with a partial aggregate and no dedupe.
    """
    return is_hot(keyed(entries(spark, folder), key).select("horse_key"), ["horse_key"])
