"""Global ordering without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned and sorted by Spark, numbered inside each
partition, and shifted by the sizes of the partitions before them.  Only one
row per partition (its count and first id) is combined across partitions, so
the work stays spread over the cluster however large the table grows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize


def global_positions(df: DataFrame, order: Sequence[Column | str], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order``; ties take consecutive positions in any order.

    The sorted copy is checkpointed before it is numbered: range boundaries come
    from a sample, and a recomputed partition after a lost executor must see the
    same rows in the same place.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ided = materialize(sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    # One row per partition: how many rows precede it.
    sizes = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ided.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def dense_codes(values: DataFrame, group: str, value: str, out: str = "code") -> DataFrame:
    """Zero-based position of each distinct ``value`` within its ``group``, in value order.

    ``values`` must hold each (group, value) once.  Positions come from
    :func:`global_positions` over (group, value); the first position of each
    group (one row per group) is subtracted.
    """
    ranked = global_positions(values, [group, value], out="_pos")
    starts = ranked.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (
        ranked.join(F.broadcast(starts), group)
        .withColumn(out, (F.col("_pos") - F.col("_start")).cast("int"))
        .drop("_pos", "_start")
    )
