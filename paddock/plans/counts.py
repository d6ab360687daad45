"""Jobs counting recent placings per horse and per jockey on a surface."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import history, rolling
from paddock.operators.filters import usable_entries
from paddock.plans.common import current, entries, hot_horses, keyed, loose_horse_key, with_date

HORSE = ["horse_key"]
PAIR = ["jockey", "field"]


def place_columns(prefix: str) -> list[str]:
    return [rolling.count_name(prefix, r, n) for r in (1, 2, 3) for n in rolling.HORIZONS]


def last_start_and_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The horse's last finish, days since its last start and its recent top-three finishes.

    Usable current entries only.  The previous race comes from a lag on
    (date, entry_id); the counts from range frames on the race day, so the
    horse is shuffled and sorted once for both.  When one horse holds more
    rows than a task should sort, the lag comes from global positions and the
    counts from per-day totals instead, with the same results.
    """
    df = keyed(usable_entries(current(spark, folder)), loose_horse_key()).select("entry_id", "horse_key", "date", "rank")
    if hot_horses(spark, folder, loose_horse_key()):
        last = history.position_history(df, HORSE, "date", ["rank"], 1, recent=None)
        counted = rolling.pair_outcome_counts(last, HORSE, "date", prefix="horse")
        return counted.select("entry_id", "date", "p_rank_0", "p_days_0", *place_columns("horse"))
    w = history.ascending(HORSE, "date")
    return df.select(
        "entry_id",
        "date",
        F.lag("rank", 1).over(w).alias("p_rank_0"),
        F.datediff(F.col("date"), F.lag("date", 1).over(w)).alias("p_days_0"),
        *rolling.outcome_count_columns(HORSE, "date", "rank"),
    )


def jockey_surface_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each current entry's jockey-surface placings over four horizons, excluding its race day."""
    df = with_date(current(spark, folder)).select("entry_id", "jockey", "field", "date", "rank")
    out = rolling.pair_outcome_counts(df, PAIR, "date", prefix="jockey_field")
    return out.select("entry_id", "jockey", "field", "date", *place_columns("jockey_field"))


def pair_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Jockey-surface placings for every delivered row; repeated rows count each time."""
    df = with_date(entries(spark, folder)).select("entry_id", "delivered_at", "jockey", "field", "date", "rank")
    out = rolling.pair_outcome_counts(df, PAIR, "date", prefix="jockey_field")
    return out.select("entry_id", "delivered_at", *place_columns("jockey_field"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """First, second and third places per jockey, surface and race day."""
    return rolling.daily_totals(with_date(entries(spark, folder)), PAIR, "date")


def attach_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each current entry with its own jockey-surface-day placing totals (itself included)."""
    df = with_date(current(spark, folder))
    totals = rolling.daily_totals(df, PAIR, "date", prefix="day_rank_")
    out = rolling.attach_by_key(df.select("entry_id", *PAIR, "date"), totals, [*PAIR, "date"])
    return out.select("entry_id", "day_rank_1", "day_rank_2", "day_rank_3")


def trailing_sum(spark: SparkSession, folder: str) -> DataFrame:
    """prize_last90D: the horse's prize money over the 89 days before the race day."""
    df = keyed(current(spark, folder)).select("entry_id", "horse_key", "date", "prize")
    if hot_horses(spark, folder):
        return rolling.trailing_sum_by_day(df, HORSE, "date", "prize", 90, "prize_last90D").select("entry_id", "prize_last90D")
    return rolling.trailing_sum(df, HORSE, "date", "prize", 90, "prize_last90D").select("entry_id", "prize_last90D")


def entity_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The horse's first, second and third places over four horizons, excluding the race day."""
    df = keyed(current(spark, folder)).select("entry_id", "horse_key", "date", "rank")
    if hot_horses(spark, folder):
        return rolling.pair_outcome_counts(df, HORSE, "date", prefix="horse").select("entry_id", *place_columns("horse"))
    return df.select("entry_id", *rolling.outcome_count_columns(HORSE, "date", "rank"))
