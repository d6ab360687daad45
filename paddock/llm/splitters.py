"""Even sharding of records by sampled splitters.

A sample in which large records are likelier gives key boundaries that cut the
data into ranges of similar size.  The ranges are sorted on their own, in
parallel, and their measured sizes are added up.  A range that reaches over the
quota of a shard is subdivided at that byte, so shards differ by no more than
one record, whatever the sample was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

RANGE_ROWS = 2_000_000
SAMPLES_PER_RANGE = 20


def _splitters(records: DataFrame, key: list[str], size: str, ranges: int, total: int) -> list[Column]:
    """Quantile boundaries of the keys, weighted by size; the sample holds about 20 rows for each range."""
    per_sample = max(1, total // (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64(*key, F.lit("splitters")), F.lit(per_sample))
    drawn = records.where(chance < F.col(size)).select(*key, F.greatest(F.col(size), F.lit(per_sample)).alias("_stands_for"))
    # The sample is bounded, so one task may sort it.
    running = F.sum("_stands_for").over(Window.orderBy(*key))
    cuts = drawn.withColumn("_cut", F.floor(running * ranges / (total + 1))).groupBy("_cut").agg(F.min(F.struct(*key)).alias("k")).where("_cut > 0")
    types = dict(records.dtypes)
    return [F.struct(*(F.lit(row.k[c]).cast(types[c]).alias(c) for c in key)) for row in cuts.orderBy("k").collect()]


def _range_of(splitters: list[Column], key: list[str]) -> Column:
    """How many splitters lie at or below the key: first among every n-th, then within that stretch."""
    if not splitters:
        return F.lit(0)
    own = F.struct(*key)
    step = max(1, int(len(splitters) ** 0.5))
    stretch = F.size(F.filter(F.array(*splitters[step - 1::step]), lambda s: s <= own))
    within = F.slice(F.array(*splitters), stretch * step + 1, F.lit(step))
    return stretch * step + F.size(F.filter(within, lambda s: s <= own))


def shard_evenly(records: DataFrame, shards: int, size: str, key: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every record.

    Shards follow the order of ``key`` and hold near equal sums of ``size``, a
    positive whole number.  A key shared by many rows is split like any other
    when the later key columns tell the rows apart.  Repeated rows each get a
    place; an empty table gives no rows.  The records are written to the
    checkpoint folder, so pass narrow ones.
    """
    base = materialize(records)
    total, rows = base.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(4 * shards, -(-rows // RANGE_ROWS))
    ranged = base.withColumn("_range", _range_of(_splitters(base, key, size, ranges, total), key))

    # One row for each range: what lies before it.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_size"))
    ahead = sums.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_ahead"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_ahead"))

    inside = Window.partitionBy("_range").orderBy(*key)
    sofar = F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("_size_ahead") + F.col("_sofar") - F.col(size) / 2
    placed = (
        ranged.withColumn("_row", F.row_number().over(inside)).withColumn("_sofar", sofar)
        .join(F.broadcast(ahead), "_range")
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_rows_ahead") + F.col("_row") - 1)
        .select(*records.columns, "shard", "_row")
    )
    placed = materialize(placed)
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(*records.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
