"""Structured Streaming over race-entry deliveries.

Each job reads delivered rows as a file stream and handles every micro-batch
in ``foreachBatch``.  A batch writes only into folders named by its batch id
(``batch_id=<n>``) and overwrites them when it runs again, so a batch re-run
after a stop, even one stopped in the middle of a write, replaces its own
partial output instead of adding to it.  Progress lives in the stream's
checkpoint; results are read back as views over the batch folders.

* ``upsert_entries``: keeps a table with the latest delivered version of each
  entry, so an older version arriving later never wins.  Changes are merged
  into it once they have grown to its size.  Merged copies that a newer one
  replaced stay on disk for their readers; nothing else needs them.
* ``validate_stream``: routes failing rows with reasons to a quarantine table
  and passing rows to a clean table.
* ``horse_form_stream`` / ``jockey_form_stream``: keep placing counts up to
  date.  A batch recomputes the counts of every entry its rows can change: all
  entries of a touched horse, or the entries of a touched jockey-surface pair
  dated within the longest horizon after a touched day, reading that pair's
  rows only within a horizon around the touched days.  The latest result row
  of an entry is its current value.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.dates import CENTURY, epoch_day, race_date
from paddock.functions.keys import horse_key
from paddock.operators import history, rolling
from paddock.operators.validation import split_entries
from paddock.operators.versions import latest_of_stored, latest_versions
from paddock.racing import FILL_TOKEN, HORIZONS
from paddock.session import store
from paddock.sources.tables import RACE_ENTRY_SCHEMA

BATCH = "batch_id"
PAIR = ["jockey", "field"]
HORSE = ["horse_1", "horse_2"]


def delivery_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Delivered rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(RACE_ENTRY_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows to its own folder of ``table``, replacing a partial earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def batch_view(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch-folder table with their batch id; empty before the first batch."""
    try:
        return spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
        raise


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    return latest_of_stored(rows, keys, BATCH).drop(BATCH)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch, with progress in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- upsert ---------------------------------------------------------------


MARK_SCHEMA = T.StructType([T.StructField("upto", T.LongType()), T.StructField("rows", T.LongType())])


def _last_mark(spark: SparkSession, table: str) -> tuple[int, int, int]:
    """Number of the newest merged copy, the last batch it covers and its rows; (-1, -1, 0) before the first."""
    last = batch_view(spark, f"{table}/marks", MARK_SCHEMA).orderBy(F.desc(BATCH)).first()
    return (last[BATCH], last["upto"], last["rows"]) if last else (-1, -1, 0)


def _changes(spark: SparkSession, table: str, upto: int) -> DataFrame:
    """Rows of the batches after ``upto``, with their batch id."""
    return batch_view(spark, f"{table}/changes", RACE_ENTRY_SCHEMA).where(F.col(BATCH) > upto)


def _write_merged(rows: DataFrame, table: str, number: int, upto: int) -> None:
    """Write a merged copy, then its mark: without the mark nothing reads the copy."""
    spark = rows.sparkSession
    write_batch(latest_of_stored(rows), f"{table}/merged", number)
    count = spark.read.schema(RACE_ENTRY_SCHEMA).parquet(f"{table}/merged/{BATCH}={number}").count()
    write_batch(spark.createDataFrame([(upto, count)], MARK_SCHEMA), f"{table}/marks", number)


def _held_versions(spark: SparkSession, table: str) -> DataFrame:
    number, upto, _ = _last_mark(spark, table)
    changes = _changes(spark, table, upto).drop(BATCH)
    if number < 0:
        return changes
    return spark.read.schema(RACE_ENTRY_SCHEMA).parquet(f"{table}/merged/{BATCH}={number}").unionByName(changes)


def current_view(spark: SparkSession, table: str) -> DataFrame:
    """The latest delivered version of each entry in an upsert table."""
    return latest_of_stored(_held_versions(spark, table))


def merge_changes(spark: SparkSession, table: str) -> None:
    """Merge all changes into a copy with one row per entry; call it only while no batch is running."""
    number, upto, _ = _last_mark(spark, table)
    last = _changes(spark, table, upto).agg(F.max(BATCH)).first()[0]
    if last is not None:
        _write_merged(_held_versions(spark, table), table, number + 1, last)


def upsert_handler(table: str) -> Callable[[DataFrame, int], None]:
    """Upsert a batch into the table at ``table``.

    The table is a merged copy with one row per entry, and the changes of later
    batches.  Once the changes have as many rows as the copy, they are merged
    into a new one.  So a batch costs its own rows and, on average, about as
    many rows of merging, and a reader never meets more than twice the table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number, upto, rows = _last_mark(spark, table)
        if batch_id <= upto or number < 0:
            # The first batch, or one that was merged just before a stop: merging it again changes nothing.
            _write_merged(_held_versions(spark, table).unionByName(batch), table, number + 1, max(batch_id, upto))
            return
        write_batch(latest_of_stored(batch), f"{table}/changes", batch_id)
        if _changes(spark, table, upto).count() >= rows:
            _write_merged(_held_versions(spark, table), table, number + 1, batch_id)

    return handle


def upsert_entries(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge a delivery stream into the upsert table at ``table``."""
    return run_stream(stream, upsert_handler(table), checkpoint, available_now, None)


# -- validation -----------------------------------------------------------


def validation_handler(quarantine: str, clean: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The files are read once for each table: a copy in memory would be many times their size.
        passed, failed = split_entries(batch)
        write_batch(failed, quarantine, batch_id)
        write_batch(passed, clean, batch_id)

    return handle


def validate_stream(stream: DataFrame, quarantine: str, clean: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Route failing rows, with reasons, to ``quarantine`` and passing rows to ``clean``."""
    return run_stream(stream, validation_handler(quarantine, clean), checkpoint, available_now)


# -- placing counts -------------------------------------------------------


def _horse(df: DataFrame) -> DataFrame:
    """Rows with their date and ``HORSE``: 128 bits of hash stand for the long horse key wherever rows are moved."""
    key = horse_key(FILL_TOKEN)
    return df.withColumns({"horse_1": F.xxhash64(key), "horse_2": F.xxhash64(F.lit(1), key), "date": race_date()})


def touched(batch: DataFrame, held: DataFrame, cols: list[str]) -> DataFrame:
    """Key values of a batch's rows and of the versions in ``held``, from earlier batches, that they may replace."""
    ids = batch.select("entry_id").distinct()
    before = held.join(ids, "entry_id", "left_semi").select(*cols)
    return batch.select(*cols).unionByName(before).distinct()


def current_of(table: DataFrame, keys: DataFrame, cols: list[str], where=None) -> DataFrame:
    """Current versions, under one of ``keys`` (and meeting ``where``), of the entries in ``table``.

    Candidates are found among the versions meeting ``where``; their current
    version is then taken over all versions, so an entry whose latest version
    moved out of the keys or the condition is left out.
    """
    found = table if where is None else table.where(where)
    ids = found.join(keys, cols, "left_semi").select("entry_id").distinct()
    cur = latest_versions(table.join(ids, "entry_id", "left_semi"), ["entry_id"], "delivered_at")
    cur = cur.join(keys, cols, "left_semi")
    return cur if where is None else cur.where(where)


def horse_counts_handler(log: str, results: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, log, batch_id)
        versions = _horse(batch_view(spark, log, RACE_ENTRY_SCHEMA))
        mine = _horse(spark.read.parquet(f"{log.rstrip('/')}/{BATCH}={batch_id}"))
        horses = touched(mine, versions.where(F.col(BATCH) < batch_id), HORSE)
        rows = store(current_of(versions, horses, HORSE).select("entry_id", *HORSE, "date", "rank"))
        names = [rolling.count_name("horse", r, n) for r in (1, 2, 3) for n in HORIZONS]
        if history.is_hot(rows, HORSE):
            counts = rolling.pair_outcome_counts(rows, HORSE, "date", prefix="horse").select("entry_id", *names)
        else:
            counts = rows.select("entry_id", *rolling.outcome_count_columns(HORSE, "date", "rank", prefix="horse"))
        write_batch(counts, results, batch_id)

    return handle


def reached_days(totals: DataFrame, days: DataFrame, horizon: int) -> DataFrame:
    """``totals`` (one row per pair and day) with ``reached``: true from a day in ``days`` up to ``horizon - 1`` days later.

    Days of a pair without totals are added, with nulls: they too reach later ones.
    """
    marked = totals.unionByName(days.select(*PAIR, "date", F.lit(True).alias("touched")), allowMissingColumns=True)
    sums = [c for c in totals.columns if c not in (*PAIR, "date")]
    each = marked.groupBy(*PAIR, "date").agg(*[F.sum(c).alias(c) for c in sums], F.max("touched").alias("touched"))
    last = F.max(F.when(F.col("touched"), F.col("date"))).over(Window.partitionBy(*PAIR).orderBy(epoch_day("date")))
    return each.select(*totals.columns, F.coalesce(F.datediff("date", last) < horizon, F.lit(False)).alias("reached"))


def jockey_counts_handler(log: str, results: str) -> Callable[[DataFrame, int], None]:
    horizon = max(HORIZONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The log is partitioned by race year, so the date window below prunes folders.
        write_batch(batch, log, batch_id, ["year"])
        versions = batch_view(spark, log, RACE_ENTRY_SCHEMA).withColumn("date", race_date())
        mine = spark.read.parquet(f"{log.rstrip('/')}/{BATCH}={batch_id}").withColumn("date", race_date())
        days = store(touched(mine, versions.where(F.col(BATCH) < batch_id), [*PAIR, "date"]))
        lo, hi = days.agg(F.min("date"), F.max("date")).first()
        if lo is None:
            return
        # A touched day reaches entries up to a horizon later, which look back a horizon.
        first = lo - _dt.timedelta(days=horizon - 1)
        last = hi + _dt.timedelta(days=horizon - 1)
        window = F.col("year").between(first.year - CENTURY, last.year - CENTURY) & F.col("date").between(F.lit(first), F.lit(last))
        cur = store(current_of(versions, days.select(*PAIR).distinct(), PAIR, window).select("entry_id", *PAIR, "date", "rank"))
        totals = reached_days(rolling.daily_totals(cur, PAIR, "date"), days, horizon)
        feats = rolling.day_count_features(totals, PAIR, "date", prefix="jockey_field", keep=["reached"]).where("reached")
        out = rolling.attach_by_key(cur.select("entry_id", *PAIR, "date"), feats, [*PAIR, "date"]).where("reached")
        names = [rolling.count_name("jockey_field", r, n) for r in (1, 2, 3) for n in HORIZONS]
        write_batch(out.select("entry_id", *PAIR, "date", *names), results, batch_id)

    return handle


def form_stream(stream: DataFrame, log: str, results: str, checkpoint: str, kind: str = "horse", available_now: bool = True) -> StreamingQuery:
    """Keep horse (``kind="horse"``) or jockey-surface (``kind="jockey"``) placing counts current."""
    handler = horse_counts_handler(log, results) if kind == "horse" else jockey_counts_handler(log, results)
    return run_stream(stream, handler, checkpoint, available_now)


def horse_results_schema() -> T.StructType:
    names = [rolling.count_name("horse", r, n) for r in (1, 2, 3) for n in HORIZONS]
    return T.StructType([T.StructField("entry_id", T.LongType())] + [T.StructField(n, T.LongType()) for n in names])


def jockey_results_schema() -> T.StructType:
    names = [rolling.count_name("jockey_field", r, n) for r in (1, 2, 3) for n in HORIZONS]
    return T.StructType(
        [T.StructField("entry_id", T.LongType()), T.StructField("jockey", T.StringType()), T.StructField("field", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(n, T.LongType()) for n in names]
    )


def form_view(spark: SparkSession, results: str, kind: str = "horse") -> DataFrame:
    """The current counts: each entry's row from the latest batch that recomputed it."""
    schema = horse_results_schema() if kind == "horse" else jockey_results_schema()
    return latest_rows(batch_view(spark, results, schema), ["entry_id"])
