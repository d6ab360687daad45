"""What a horse and the others in its race have done before.

A race is keyed by ``RACE``.  A race has at most a few dozen runners, so its
pairs are made inside the race and no horse is ever joined with all others.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import epoch_day

RACE = ("date", "place", "race_num")
FORM_DAYS = 359


def runners(entries: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """One row per race and ``horse_key`` with its lowest ``rank``, however many entries it has there."""
    return entries.groupBy(*race, "horse_key").agg(F.min("rank").alias("rank"))


def with_totals(entries: DataFrame, totals: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """``entry_id`` and the runner's totals, 0 where it has none."""
    names = [c for c in totals.columns if c not in (*race, "horse_key")]
    joined = entries.select("entry_id", *race, "horse_key").join(totals, [*race, "horse_key"], "left")
    return joined.select("entry_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def head_to_head(entries: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """For each entry: opponents, those met on earlier days, the meetings, and who was ahead in them.

    Each pair of runners is one narrow row per race, in which 128 bits of hash
    stand for a horse's long name.  A running total over the pair's earlier days
    gives its record, so a day's own results never count.  Only pairs that met
    before are brought back to their entries.
    """
    rows = entries.select("entry_id", *race, F.xxhash64("horse_key").alias("h1"), F.xxhash64(F.lit(1), "horse_key").alias("h2"), "rank").repartition(*race)
    horse = F.struct("h1", "h2")
    field = rows.groupBy(*race, "h1", "h2").agg(F.min("rank").alias("rank")).groupBy(*race).agg(F.collect_list(F.struct(horse.alias("horse"), "rank")).alias("field"))
    pairs = field.select(*race, "field", F.explode("field").alias("a")).select(
        *race, "a", F.explode(F.filter("field", lambda x: x["horse"] > F.col("a.horse"))).alias("b")).select(
        *race, F.col("a.horse.h1").alias("a1"), F.col("a.horse.h2").alias("a2"), F.col("b.horse.h1").alias("b1"), F.col("b.horse.h2").alias("b2"),
        F.signum(F.col("b.rank") - F.col("a.rank")).cast("tinyint").alias("lead"))
    earlier = Window.partitionBy("a1", "a2", "b1", "b2").orderBy(epoch_day("date")).rangeBetween(Window.unboundedPreceding, -1)
    record = pairs.select(
        *race, "a1", "a2", "b1", "b2", F.count(F.lit(1)).over(earlier).alias("meetings"),
        F.count_if(F.col("lead") > 0).over(earlier).alias("a_ahead"), F.count_if(F.col("lead") < 0).over(earlier).alias("b_ahead")).where("meetings > 0")
    sides = record.select(*race, "meetings", F.inline(F.array(
        F.struct(F.col("a1").alias("h1"), F.col("a2").alias("h2"), F.col("a_ahead").alias("ahead"), F.col("b_ahead").alias("behind")),
        F.struct(F.col("b1").alias("h1"), F.col("b2").alias("h2"), F.col("b_ahead").alias("ahead"), F.col("a_ahead").alias("behind")))))
    totals = sides.groupBy(*race, "h1", "h2").agg(
        F.count(F.lit(1)).alias("opponents_met"), F.sum("meetings").alias("meetings"), F.sum("ahead").alias("times_ahead"), F.sum("behind").alias("times_behind"))
    # A race that lacks a part of its key is no known race, so nobody is known to run in it.
    known = reduce(and_, (F.col(c).isNotNull() for c in race))
    others = F.when(known, F.size(F.collect_set(horse).over(Window.partitionBy(*race))) - 1)
    joined = rows.select("entry_id", *race, "h1", "h2", others.alias("opponents")).join(totals, [*race, "h1", "h2"], "left")
    return joined.select("entry_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("opponents", "opponents_met", "meetings", "times_ahead", "times_behind")])


def competitor_wins(entries: DataFrame, race: Sequence[str] = RACE, days: int = FORM_DAYS) -> DataFrame:
    """For each entry: starts and wins over the previous ``days`` days, of the horse and of its opponents."""
    recent = Window.partitionBy("horse_key").orderBy(epoch_day("date")).rangeBetween(-days, -1)
    form = runners(entries, race).select(
        *race, "horse_key", F.count("rank").over(recent).alias("starts"), F.count_if(F.col("rank") == 1).over(recent).alias("wins"))
    whole = Window.partitionBy(*race)
    best = whole.orderBy(F.col("wins").desc(), "horse_key")
    ends = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = form.select(
        *race, "horse_key", "starts", "wins", (F.count(F.lit(1)).over(whole) - 1).alias("opponents"),
        (F.sum("starts").over(whole) - F.col("starts")).alias("opponent_starts"), (F.sum("wins").over(whole) - F.col("wins")).alias("opponent_wins"),
        # The most wins among the others: the second most for the leader itself.
        F.when(F.row_number().over(best) == 1, F.nth_value("wins", 2).over(ends)).otherwise(F.max("wins").over(whole)).alias("best_opponent_wins"),
        (F.rank().over(whole.orderBy(F.col("wins").desc())) - 1).alias("opponents_ahead"))
    return with_totals(entries, totals, race)
