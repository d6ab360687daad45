"""Jobs on each horse's sequence of races: recency, the cap, gaps, the previous race and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import history
from paddock.plans.common import current, entries, hot_horses, keyed

HORSE = ["horse_key"]


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """order: 1 for the horse's latest date, tied dates sharing their mean position."""
    df = keyed(current(spark, folder))
    if hot_horses(spark, folder):
        return history.recency_rank_by_day(df, HORSE, "date").select("entry_id", "order")
    return history.recency_rank(df, HORSE, "date").select("entry_id", "order")


def latest_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Each horse's latest entries, up to the largest horse's count minus three."""
    df = keyed(current(spark, folder)).select("entry_id", "horse_key", "date")
    return history.latest_per_entity(df, HORSE, "date")


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """p_days_0..9: days between the entry and the horse's consecutive earlier races."""
    df = keyed(current(spark, folder)).select("entry_id", "horse_key", "date")
    gaps = [f"p_days_{i}" for i in range(history.HISTORY_DEPTH)]
    if hot_horses(spark, folder):
        return history.position_history(df, HORSE, "date", [], recent=None).select("entry_id", *gaps)
    return df.select("entry_id", *history.gap_columns(HORSE, "date"))


def prior_event_join(spark: SparkSession, folder: str) -> DataFrame:
    """p_rank_0, p_date_0: rank and date of the horse's previous entry."""
    df = keyed(current(spark, folder)).select("entry_id", "horse_key", "date", "rank")
    if hot_horses(spark, folder):
        return history.position_history(df, HORSE, "date", ["rank", "date"], 1, recent=None).select("entry_id", "p_rank_0", "p_date_0")
    return history.prior_event_join(df, HORSE, "date", ["rank", "date"]).select("entry_id", "p_rank_0", "p_date_0")


def sort_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row numbered by horse key, date, entry_id and delivery time."""
    df = keyed(entries(spark, folder)).select("horse_key", "date", "entry_id", "delivered_at")
    ordered = history.sort_events(df, ["horse_key", "date", "entry_id", "delivered_at"])
    return ordered.select("position", "horse_key", "date", "entry_id", "delivered_at")


def max_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """max_rows: the most delivered rows sharing one horse key."""
    return history.max_group_size(keyed(entries(spark, folder)), HORSE)


def same_day_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Horse and date pairs held by more than one current entry."""
    df = keyed(current(spark, folder))
    return (
        df.groupBy("horse_key", "date").agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
    )
