"""Trailing outcome counts that exclude the current race day.

A count over the last ``N`` days covers the days ``date - N + 1`` to
``date - 1``: a range frame ``[-(N - 1), -1]`` on the epoch day, so every row
of the same day is outside the frame and a race exactly ``N`` days back is
out too.  All horizons and places of one key are frames of one window, which
Spark evaluates in a single sorted pass.

Entity counts (a horse: a few dozen rows) run on the rows directly.  Pair
counts (a jockey on a surface) can be very hot: one rider may hold a large
share of all rows.  They are first reduced to one row per pair and day, so a
frame never holds more rows than there are race days, and the day totals are
joined back to the entries.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.codes import place_indicator
from paddock.functions.dates import day_order
from paddock.racing import HORIZONS, TOP_PLACES
from paddock.session import materialize

# Day-total tables with at most this many rows are broadcast to the entries.
BROADCAST_DAY_ROWS = 1_000_000


def trailing_frame(keys: Sequence[str], date: str | Column, days: int) -> Window:
    """Rows of the same key dated ``date - days + 1`` to ``date - 1``."""
    return Window.partitionBy(*keys).orderBy(day_order(date)).rangeBetween(-(days - 1), -1)


def trailing_sum(df: DataFrame, keys: Sequence[str], date: str, col: str, days: int, out: str | None = None) -> DataFrame:
    """Add ``<col>_last<days>D``: the key's sum of ``col`` over the previous ``days - 1`` days."""
    out = out or f"{col}_last{days}D"
    total = F.sum(F.col(col).cast("double")).over(trailing_frame(keys, date, days))
    return df.withColumn(out, F.coalesce(total, F.lit(0.0)))


def count_name(prefix: str, place: int, days: int) -> str:
    return f"{prefix}_rank{place}_last{days}D"


def outcome_count_columns(keys: Sequence[str], date: str | Column, outcome: str, horizons: Sequence[int] = HORIZONS, top: int = TOP_PLACES, prefix: str = "horse") -> list[Column]:
    """``<prefix>_rank<r>_last<N>D`` for r in 1..top and each horizon, place-major."""
    cols = []
    for r in range(1, top + 1):
        hit = place_indicator(outcome, r).cast("bigint")
        for n in horizons:
            total = F.sum(hit).over(trailing_frame(keys, date, n))
            cols.append(F.coalesce(total, F.lit(0).cast("bigint")).alias(count_name(prefix, r, n)))
    return cols


def entity_outcome_counts(df: DataFrame, keys: Sequence[str], date: str, outcome: str = "rank", horizons: Sequence[int] = HORIZONS, top: int = TOP_PLACES, prefix: str = "horse") -> DataFrame:
    """Per-row counts of the entity's finishes in each top place over each horizon."""
    return df.select("*", *outcome_count_columns(keys, date, outcome, horizons, top, prefix))


def daily_totals(df: DataFrame, keys: Sequence[str], date: str, outcome: str = "rank", top: int = TOP_PLACES, prefix: str = "rank_") -> DataFrame:
    """One row per key and date: how many rows finished in each place 1..top.

    Partial aggregation runs before the shuffle, so a hot key ships one row
    per map task and day.
    """
    aggs = [F.sum(place_indicator(outcome, r).cast("bigint")).alias(f"{prefix}{r}") for r in range(1, top + 1)]
    return df.groupBy(*keys, date).agg(*aggs)


def day_count_features(days: DataFrame, keys: Sequence[str], date: str, horizons: Sequence[int] = HORIZONS, top: int = TOP_PLACES, prefix: str = "jockey_field", day_prefix: str = "rank_", keep: Sequence[str] = ()) -> DataFrame:
    """Trailing counts on a table holding one row per key and day, and its columns in ``keep``.

    The frame ``[-(N - 1), -1]`` leaves out the day's own row, hence every ride
    of that day.
    """
    cols = []
    for r in range(1, top + 1):
        for n in horizons:
            total = F.sum(F.col(f"{day_prefix}{r}")).over(trailing_frame(keys, date, n))
            cols.append(F.coalesce(total, F.lit(0).cast("bigint")).cast("bigint").alias(count_name(prefix, r, n)))
    return days.select(*keys, date, *keep, *cols)


def attach_by_key(df: DataFrame, features: DataFrame, keys: Sequence[str], broadcast_rows: int | None = None) -> DataFrame:
    """Left-join per-key features to every row; null keys match null keys.

    ``features`` holds one row per key, so no row is lost or multiplied.  It is
    materialised and counted: a table of at most ``broadcast_rows`` rows is
    broadcast, a larger one is joined by shuffle, where adaptive execution
    splits the partitions of hot keys.
    """
    feats = materialize(features)
    if feats.count() <= (BROADCAST_DAY_ROWS if broadcast_rows is None else broadcast_rows):
        feats = F.broadcast(feats)
    renamed = feats.select(*[F.col(c).alias(f"_fk_{c}") for c in keys], *[c for c in feats.columns if c not in keys])
    cond = None
    for c in keys:
        part = F.col(c).eqNullSafe(F.col(f"_fk_{c}"))
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "left").drop(*[f"_fk_{c}" for c in keys])


def pair_outcome_counts(df: DataFrame, keys: Sequence[str], date: str, outcome: str = "rank", horizons: Sequence[int] = HORIZONS, top: int = TOP_PLACES, prefix: str = "jockey_field", broadcast_rows: int | None = None) -> DataFrame:
    """Per-row counts of the key's places over each horizon, excluding every row of the same day."""
    days = daily_totals(df, keys, date, outcome, top)
    feats = day_count_features(days, keys, date, horizons, top, prefix)
    out = attach_by_key(df, feats, [*keys, date], broadcast_rows)
    names = [count_name(prefix, r, n) for r in range(1, top + 1) for n in horizons]
    return out.select(*df.columns, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in names])


def trailing_sum_by_day(df: DataFrame, keys: Sequence[str], date: str, col: str, days: int, out: str | None = None, broadcast_rows: int | None = None) -> DataFrame:
    """:func:`trailing_sum` through per-day totals, for keys too large for one task."""
    out = out or f"{col}_last{days}D"
    totals = df.groupBy(*keys, date).agg(F.sum(F.col(col).cast("double")).alias("_day_total"))
    frame = F.sum("_day_total").over(trailing_frame(keys, date, days))
    feats = totals.select(*keys, date, F.coalesce(frame, F.lit(0.0)).alias(out))
    joined = attach_by_key(df, feats, [*keys, date], broadcast_rows)
    return joined.select(*df.columns, F.coalesce(F.col(out), F.lit(0.0)).alias(out))
