"""Current versions of re-delivered rows."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

# Up to this many repeated keys are sent to every task.
BROADCAST_KEYS = 2_000_000


def latest_versions(df: DataFrame, keys: Sequence[str] = ("entry_id",), version: str = "delivered_at") -> DataFrame:
    """One row per key: the row with the latest ``version``.

    Rows equal in key and version are copies, so any one of them stands for
    all.  ``row_number() = 1`` plans a partial top-1 before the shuffle, so a key
    delivered many times ships one row per map task, not all of its copies.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def latest_of_stored(df: DataFrame, keys: Sequence[str] = ("entry_id",), version: str = "delivered_at", limit: int = BROADCAST_KEYS) -> DataFrame:
    """:func:`latest_versions` of a stored table, without moving the rows that have only one version.

    A first pass over the key columns finds the keys that repeat.  Only their
    rows are shuffled; all others stay where they are read.  With more than
    ``limit`` such keys every row is shuffled.
    """
    repeated = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*[F.col(k).alias(f"_r_{k}") for k in keys]))
    found = repeated.count()
    if found > limit:
        return latest_versions(df, keys, version)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys))
    single = df.join(F.broadcast(repeated), same, "left_anti")
    return single.unionAll(latest_versions(df.join(F.broadcast(repeated), same, "left_semi"), keys, version)) if found else df


def current_entries(df: DataFrame) -> DataFrame:
    """The current version of each delivered race entry, every column unchanged."""
    return latest_of_stored(df, ("entry_id",), "delivered_at")
