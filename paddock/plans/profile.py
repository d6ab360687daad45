"""Profiling jobs: sizes and cardinalities that choose history depth, cap and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.keys import compact_race_key
from paddock.operators.encoding import apply_codes, fit_category_codes
from paddock.plans.common import current, entries, stored_horse_key
from paddock.racing import CATEGORICAL_COLUMNS, FILL_TOKEN

# Relative standard deviation of the distinct-count sketches: well inside 2 %.
SKETCH_RSD = 0.005
# Relative rank error of the percentile sketch: well inside 1 % of the horses.
QUANTILE_ACCURACY = 10_000


def starts_per_horse_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """horses (exact), median and 90th-percentile starts (sketched) and max starts (exact)."""
    starts = current(spark, folder).groupBy(stored_horse_key().alias("horse_key")).agg(F.count(F.lit(1)).alias("s"))
    q = F.percentile_approx("s", [0.5, 0.9], QUANTILE_ACCURACY)
    return starts.agg(
        F.count(F.lit(1)).cast("bigint").alias("horses"),
        q.getItem(0).cast("bigint").alias("median_starts"),
        q.getItem(1).cast("bigint").alias("p90_starts"),
        F.max("s").cast("bigint").alias("max_starts"),
    )


def distinct_horses_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """A HyperLogLog++ estimate of the number of distinct horse keys."""
    return entries(spark, folder).agg(F.approx_count_distinct(stored_horse_key(), SKETCH_RSD).cast("bigint").alias("horses"))


def category_cardinality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of each categorical column, the horse key standing for horse_name."""
    df = entries(spark, folder).withColumn("horse_name", stored_horse_key())
    filled = df.select(*[F.coalesce(F.col(c), F.lit(FILL_TOKEN)).alias(c) for c in CATEGORICAL_COLUMNS])
    values = filled.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "value")
    return values.groupBy("column_name").agg(F.approx_count_distinct("value", SKETCH_RSD).cast("bigint").alias("distinct_values"))


def race_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact race keys (venue as its code) held by two or more distinct races.

    Venues are coded like any category; the venue dictionary is joined by the
    size-checked lookup, since new venues keep arriving with new rows.
    """
    df = entries(spark, folder)
    places = fit_category_codes(df, ["place"])
    races = df.select("year", "month", "day", "place", "race_num").distinct()
    coded = apply_codes(races, places, ["place"])
    keyed = coded.select(compact_race_key("year", "month", "day", "place", "race_num").alias("race_key"))
    return keyed.groupBy("race_key").agg(F.count(F.lit(1)).alias("races")).where(F.col("races") > 1)
