"""The training table: cleaned entries with race history, placing counts, a race key and trims.

Stage order keeps the wide table from ever being shuffled:

1. Clean and encode the current entries and add the race date.  The cleaned
   rows and the dictionary are written down; the encoded base is a plan over
   them, so that its horse-key join and the horse windows share a shuffle.
2. On a narrow branch (keys, date, rank) number each horse's rows from the
   latest, apply the entry cap, count the jockey-surface placings of the capped
   rows per day and take the earliest capped date.
3. Join the jockey counts to the base by (jockey, surface, date).
4. Shuffle the base once by horse: the horse's placing counts over its capped
   rows, then history slots and day gaps, then the cap, all on that one
   partitioning and sort.
5. Add the race key, trim the warm-up period and drop the columns that are
   not model inputs.

Horse and pair windows group on the key *text*, not on its code, so rows
whose values a pinned dictionary lacks still find their own history.  When one
horse holds more rows than a task should sort, steps 2 and 4 use global
positions and per-day totals instead of per-horse windows, with the same
results.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import epoch_day, race_date
from paddock.functions.keys import compact_race_key
from paddock.operators import columns, history, rolling
from paddock.operators.encoding import fit_category_codes, saved_codes
from paddock.operators.versions import BROADCAST_KEYS
from paddock.plans.cleaning import categorical_columns, encode_prepared, prepare_entries
from paddock.plans.common import current, entries
from paddock.racing import (
    FILL_TOKEN,
    CAP_MARGIN,
    FINAL_DROP_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_DEPTH,
    ID_COLUMNS,
    LABEL_COLUMNS,
    POST_RACE_COLUMNS,
    WARMUP_DAYS,
)
from paddock.session import materialize, store, work_path
from paddock.sources import tables

HORSE = ["_text_horse_name"]
HORSE_HASH = ["_horse_1", "_horse_2"]
PAIR = ["_text_jockey", "_text_field"]
KEEP_TEXT = ("horse_name", "jockey", "field", "place")
# History slots carry these columns; the horse key itself is the window key and is not repeated.
SLOT_COLUMNS = tuple(c for c in HISTORY_COLUMNS if c != "horse_name")


def _after_warmup(rows: DataFrame, start: _dt.date | None, warmup_days: int) -> DataFrame:
    """Rows dated more than the warm-up days after ``start``; none without a start."""
    if start is None:
        return rows.limit(0)
    return rows.where(epoch_day("date") > epoch_day(F.lit(start)) + F.lit(warmup_days))


def build_training_table(
    current_rows: DataFrame,
    dictionary: DataFrame | None = None,
    cap: int | None = None,
    start: _dt.date | None = None,
    depth: int = HISTORY_DEPTH,
    margin: int = CAP_MARGIN,
    warmup_days: int = WARMUP_DAYS,
    ids_only: bool = False,
) -> DataFrame:
    """The training table of the given current entries.

    ``dictionary``, ``cap`` and ``start`` (the earliest date the warm-up is
    measured from) are fitted on the input unless pinned.  With ``ids_only``
    the table has just its ``entry_id`` column: the same rows are chosen, and
    what only the other columns need is not computed.
    """
    # The base is not written down: its input and the dictionary already are, and left as a
    # plan, a shuffle join on the horse key shares its partitioning with the
    # horse windows below.
    prepared = prepare_entries(current_rows)
    prepared = store(prepared.select("entry_id", "horse_name", "year", "month", "day") if ids_only else prepared)

    # The narrow branch groups on texts, so it reads the rows before encoding.  128 bits of hash stand for a horse's long key.
    horse = [F.xxhash64("horse_name").alias(HORSE_HASH[0]), F.xxhash64(F.lit(1), "horse_name").alias(HORSE_HASH[1])]
    others = [] if ids_only else [*[F.col(c.removeprefix("_text_")).alias(c) for c in PAIR], "rank"]
    narrow = prepared.select("entry_id", *horse, race_date().alias("date"), *others)

    # The largest horse decides whether one task may sort a horse's rows.
    largest = history.largest_group(narrow, HORSE_HASH)
    hot = largest > history.HOT_GROUP_ROWS

    # Narrow branch: recency position, cap, jockey-surface counts, earliest date.
    if hot:
        narrow = history.position_recency(narrow, HORSE_HASH, "date")
    else:
        narrow = narrow.withColumn("_recent", history.recency_position(HORSE_HASH, "date"))
    narrow = narrow.drop(*HORSE_HASH)
    narrow = materialize(narrow)
    if cap is None:
        cap = largest - margin
    capped = narrow.where(F.col("_recent") <= cap)
    if start is None:
        start = capped.agg(F.min("date")).first()[0]
    if ids_only:
        return _after_warmup(capped, start, warmup_days).select("entry_id")
    cleaned, _ = encode_prepared(prepared, dictionary, KEEP_TEXT)
    base = cleaned.withColumn("date", race_date())
    days = rolling.daily_totals(capped, PAIR, "date")
    pair_feats = rolling.day_count_features(days, PAIR, "date", prefix="jockey_field")
    with_pairs = rolling.attach_by_key(base, pair_feats, [*PAIR, "date"])

    if hot:
        # Positions instead of a per-horse sort; counts from per-day totals.
        wide = history.position_history(with_pairs, HORSE, "date", SLOT_COLUMNS, depth, recent="order")
        wide = wide.where(F.col("order") <= cap)
        wide = rolling.pair_outcome_counts(wide, HORSE, "date", prefix="horse")
    else:
        # One shuffle and one sort by horse.  The slots make a row many times as wide, so they
        # come last; until then, entries beyond the cap are kept for them but not counted.
        day = F.col("_day")
        placed = with_pairs.withColumn("_day", epoch_day("date")).withColumn("order", history.recency_position(HORSE, day))
        placed = placed.withColumn("_capped_rank", F.when(F.col("order") <= cap, F.col("rank")))
        counted = placed.select("*", *rolling.outcome_count_columns(HORSE, day, "_capped_rank", prefix="horse"))
        wide = history.with_history(counted, HORSE, "date", SLOT_COLUMNS, depth, order=day).where(F.col("order") <= cap)
        names = [rolling.count_name("horse", r, n) for r in (1, 2, 3) for n in rolling.HORIZONS]
        wide = wide.select(*[c for c in wide.columns if c not in (*names, "_day", "_capped_rank")], *names)

    # The venue's name, since a pinned dictionary may have no code for it.
    venue = F.coalesce("_text_place", F.lit(FILL_TOKEN))
    wide = wide.withColumn("race_key", compact_race_key("year", "month", "day", venue, "race_num", sep="_"))
    wide = _after_warmup(wide, start, warmup_days)
    pair_names = [rolling.count_name("jockey_field", r, n) for r in (1, 2, 3) for n in rolling.HORIZONS]
    wide = wide.select(*[c for c in wide.columns if c not in pair_names],
                       *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in pair_names])
    wide = columns.drop_columns(wide, FINAL_DROP_COLUMNS)
    wide = columns.drop_matching(wide, "date_")
    return wide.drop(*HORSE, *PAIR, "_text_place")


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model-ready training table of the delivered entries."""
    return build_training_table(current(spark, folder))


def column_role(name: str) -> str:
    if name in ID_COLUMNS:
        return "id"
    if name in LABEL_COLUMNS:
        return "label"
    if name in POST_RACE_COLUMNS:
        return "post_race"
    return "feature"


def catalog_of(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column_name, type_name, role) of each column of a training table."""
    return [(f.name, f.dataType.simpleString(), column_role(f.name)) for f in df.schema.fields]


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The training table's columns with their types and roles (id, label, post_race, feature).

    Only the table's plan is built to read its schema; no rows are computed
    beyond those the plan's fitted parameters need.
    """
    rows = catalog_of(_schema_frame(spark, folder))
    return spark.createDataFrame(rows, "column_name string, type_name string, role string")


def _schema_frame(spark: SparkSession, folder: str) -> DataFrame:
    """A training-table plan with the same columns, fitted on no rows."""
    raw = entries(spark, folder)
    empty = raw.limit(0)
    return build_training_table(empty, cap=1, start=_dt.date(2000, 1, 1))


def append_day(
    history_rows: DataFrame,
    day_rows: DataFrame,
    dictionary: DataFrame,
    cap: int,
    start: _dt.date,
    warmup_days: int = WARMUP_DAYS,
) -> DataFrame:
    """Training rows of the entries in ``day_rows``, one race day after ``history_rows``.

    Codes, cap and warm-up start are pinned to those of the table being
    extended.  Only the history that can reach the new rows is read: every
    earlier row of a horse running that day (for its slots and gaps) and
    every row of the trailing year (for recency positions and pair counts).
    """
    day = day_rows.agg(F.min(race_date())).first()[0]
    if day is None:
        return build_training_table(day_rows, dictionary, cap, start, warmup_days=warmup_days).limit(0)
    runners = prepare_entries(day_rows).select(F.col("horse_name").alias("_k")).distinct()
    recent = F.coalesce(race_date() >= F.date_sub(F.lit(day), max(rolling.HORIZONS)), F.lit(False))
    prior = prepare_entries(history_rows.where(~recent)).select("entry_id", F.col("horse_name").alias("_k"))
    # Rows of the trailing year are taken as they are read; the few older ones are found by their ids.
    older = materialize(prior.join(F.broadcast(runners), "_k", "left_semi").select("entry_id"))
    ids = F.broadcast(older) if older.count() <= BROADCAST_KEYS else older
    rows = history_rows.where(recent & F.col("entry_id").isNotNull()).unionByName(
        history_rows.where(~recent).join(ids, "entry_id", "left_semi")).unionByName(day_rows.where("entry_id IS NOT NULL"))
    table = build_training_table(rows, dictionary, cap, start, warmup_days=warmup_days)
    return table.join(F.broadcast(day_rows.select("entry_id")), "entry_id", "left_semi")


@dataclass
class TableParameters:
    """What every part of one training table shares: category codes, entry cap and the date the warm-up is measured from."""

    dictionary: DataFrame
    cap: int
    start: _dt.date | None

    def save(self, path: str) -> None:
        spark = self.dictionary.sparkSession
        self.dictionary.write.parquet(f"{path}/codes")
        spark.createDataFrame([(self.cap, self.start)], "cap int, start date").write.parquet(f"{path}/bounds")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TableParameters:
        cap, start = spark.read.parquet(f"{path}/bounds").first()
        return TableParameters(spark.read.parquet(f"{path}/codes"), cap, start)


def fit_parameters(rows: DataFrame, stored: DataFrame | None = None) -> TableParameters:
    """Parameters of a table over ``rows``; columns that the ``stored`` codes cover keep these."""
    prepared = prepare_entries(rows)  # read again for each parameter, a few columns at a time
    covered = set() if stored is None else {r[0] for r in stored.select("column_name").distinct().collect()}
    rest = [c for c in categorical_columns(prepared) if c not in covered]
    dictionary = fit_category_codes(prepared, rest)
    if stored is not None:
        dictionary = stored.unionByName(dictionary)
    cap = history.largest_group(prepared, ["horse_name"]) - CAP_MARGIN
    return TableParameters(dictionary, cap, prepared.agg(F.min(race_date())).first()[0])


def daily_feature_append(spark: SparkSession, folder: str, days: int = 2) -> DataFrame:
    """A training table written once and then extended by the last ``days`` race days, one after the other.

    The parameters are fitted before the first of these days, saved beside the
    table and loaded for every append, so all rows share one set of codes.
    Stored category codes pin the columns that they cover.
    """
    rows = current(spark, folder)
    dated = rows.select(race_date().alias("date")).where("date IS NOT NULL")
    recent = sorted(r[0] for r in dated.distinct().orderBy(F.desc("date")).limit(days).collect())
    before = rows.where(race_date() < F.lit(recent[0])) if recent else rows
    path = work_path(spark, "extended_table")
    fit_parameters(before, saved_codes(tables.category_codes(spark, folder))).save(f"{path}/parameters")
    build_training_table(before, *_loaded(spark, path)).write.parquet(f"{path}/rows")
    for day in recent:
        new = append_day(rows.where(race_date() < F.lit(day)), rows.where(race_date() == F.lit(day)), *_loaded(spark, path))
        new.write.mode("append").parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")


def _loaded(spark: SparkSession, path: str) -> tuple[DataFrame, int, _dt.date | None]:
    own = TableParameters.load(spark, f"{path}/parameters")
    return own.dictionary, own.cap, own.start
