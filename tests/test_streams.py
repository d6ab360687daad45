"""Stream jobs over deliveries split into files, stopped and restarted, equal the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import folder
from paddock.functions.dates import race_date
from paddock.functions.keys import horse_key
from paddock.operators import rolling
from paddock.operators.validation import split_entries
from paddock.operators.versions import current_entries
from paddock.sources import tables
from paddock.streaming import deliveries

FILES = 4


@pytest.fixture(scope="module")
def deliveries_dir(spark, tmp_path_factory):
    """The odd entries cut into files; later files hold older deliveries, so corrections arrive early."""
    src = tmp_path_factory.mktemp("deliveries")
    df = tables.race_entries(spark, folder("odd"))
    slot = F.pmod(F.xxhash64("entry_id", "delivered_at"), F.lit(FILES))
    for i in range(FILES):
        part = df.where(slot == i).orderBy(F.desc("delivered_at"))
        part.coalesce(1).write.parquet(str(src / f"stage{i}"))
    return src, df


def feed(src, dest, parts):
    """Move the data files of the given stages into the stream folder under distinct names."""
    os.makedirs(dest, exist_ok=True)
    for i in parts:
        stage = src / f"stage{i}"
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.link(stage / name, os.path.join(dest, f"d{i}_{name}"))


def run(spark, stream_dir, handler_kind, base):
    stream = deliveries.delivery_stream(spark, stream_dir, files_per_batch=1)
    if handler_kind == "upsert":
        q = deliveries.upsert_entries(stream, f"{base}/table", f"{base}/checkpoint")
    elif handler_kind == "validate":
        q = deliveries.validate_stream(stream, f"{base}/quarantine", f"{base}/clean", f"{base}/checkpoint")
    else:
        q = deliveries.form_stream(stream, f"{base}/log", f"{base}/results", f"{base}/checkpoint", handler_kind)
    q.awaitTermination()


def interrupted_run(spark, deliveries_dir, tmp_path, kind, partial_table):
    src, df = deliveries_dir
    stream_dir = str(tmp_path / "in")
    base = str(tmp_path / "out")
    feed(src, stream_dir, [0, 1])
    run(spark, stream_dir, kind, base)
    # A batch that died while writing leaves files behind in its own folder.
    df.limit(5).write.parquet(f"{base}/{partial_table}/{deliveries.BATCH}=2")
    feed(src, stream_dir, [2, 3])
    run(spark, stream_dir, kind, base)
    return base, df


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_survives_restart(spark, deliveries_dir, tmp_path):
    base, df = interrupted_run(spark, deliveries_dir, tmp_path, "upsert", "table/changes")
    assert same(deliveries.current_view(spark, f"{base}/table"), current_entries(df))


def test_upsert_table_is_merged_and_survives_stops(spark, deliveries_dir, tmp_path):
    src, df = deliveries_dir
    table, parts = str(tmp_path / "table"), [spark.read.parquet(str(src / f"stage{i}")) for i in range(FILES)]
    handle = deliveries.upsert_handler(table)

    def merged(number):
        return spark.read.parquet(f"{table}/merged/{deliveries.BATCH}={number}")

    handle(parts[0], 0)
    handle(parts[1].limit(3), 1)
    # Few changes wait beside the merged copy; many are merged with it.
    assert deliveries._last_mark(spark, table)[:2] == (0, 0)
    handle(parts[1].unionByName(parts[2]), 2)
    assert deliveries._last_mark(spark, table)[:2] == (1, 2)
    # Stopped after the merge, so the batch comes again.
    handle(parts[1].unionByName(parts[2]), 2)
    # Stopped while a later copy was written: it has no mark, and is written anew.
    df.limit(5).write.parquet(f"{table}/merged/{deliveries.BATCH}=3")
    handle(parts[3], 3)
    assert same(deliveries.current_view(spark, table), current_entries(df))
    deliveries.merge_changes(spark, table)
    number = deliveries._last_mark(spark, table)[0]
    assert same(merged(number), current_entries(df))
    deliveries.merge_changes(spark, table)
    assert deliveries._last_mark(spark, table)[0] == number


def test_validation_stream_routes_every_row_once(spark, deliveries_dir, tmp_path):
    base, df = interrupted_run(spark, deliveries_dir, tmp_path, "validate", "quarantine")
    passed, failed = split_entries(df)
    got = spark.read.parquet(f"{base}/quarantine").drop(deliveries.BATCH)
    assert same(got.select(*failed.columns), failed)
    assert spark.read.parquet(f"{base}/clean").count() == passed.count()


def test_horse_form_stream_equals_batch(spark, deliveries_dir, tmp_path):
    base, df = interrupted_run(spark, deliveries_dir, tmp_path, "horse", "log")
    cur = current_entries(df).withColumn("horse_key", horse_key("Nan")).withColumn("date", race_date())
    expected = cur.select("entry_id", *rolling.outcome_count_columns(["horse_key"], "date", "rank"))
    assert same(deliveries.form_view(spark, f"{base}/results", "horse"), expected)


def test_jockey_form_stream_equals_batch(spark, deliveries_dir, tmp_path):
    base, df = interrupted_run(spark, deliveries_dir, tmp_path, "jockey", "log")
    cur = current_entries(df).withColumn("date", race_date()).select("entry_id", "jockey", "field", "date", "rank")
    expected = rolling.pair_outcome_counts(cur, ["jockey", "field"], "date").drop("rank")
    assert same(deliveries.form_view(spark, f"{base}/results", "jockey"), expected)


def test_a_touched_day_reaches_later_days_without_a_row_for_each(spark):
    day = F.to_date("date").alias("date")
    totals = spark.createDataFrame([("a", "f", "2019-01-01", 1), ("a", "f", "2019-01-12", 0), ("a", "f", "2019-01-13", 1), ("b", "f", "2019-01-12", 1)],
                                   "jockey string, field string, date string, rank_1 long").select("jockey", "field", day, "rank_1")
    # Nobody rides on the touched day itself any more.
    days = spark.createDataFrame([("a", "f", "2019-01-03")], "jockey string, field string, date string").select("jockey", "field", day)
    found = deliveries.reached_days(totals, days, 10).orderBy("jockey", "date").collect()
    assert [(r.jockey, r.date.day, r.rank_1, r.reached) for r in found] == [
        ("a", 1, 1, False), ("a", 3, None, True), ("a", 12, 0, True), ("a", 13, 1, False), ("b", 12, 1, False)]


def test_horses_are_told_apart_by_numbers_in_stream_batches(spark):
    parts = "horse_name string, producer_name string, horse_father string, horse_mother string, year int, month int, day int"
    rows = spark.createDataFrame([("a", "p", "f", "m", 19, 1, 1), ("a", "p", "f", "m", 19, 1, 2), ("a", None, "f", "m", 19, 1, 2)], parts)
    keys = deliveries._horse(rows).select(*deliveries.HORSE)
    assert {t for _, t in keys.dtypes} == {"bigint"} and keys.distinct().count() == 2
