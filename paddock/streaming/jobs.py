"""Stream jobs over a folder of delivered tables, run until every delivered file is read.

Each job streams ``race_entries`` from ``folder`` with an available-now
trigger and returns the final view of its result table.  Tables and progress
lie in ``base``: called again with the same folder, a job reads only files
that arrived since.  Without ``base`` a job starts anew in a folder of its own
below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import work_path
from paddock.operators.validation import split_entries
from paddock.sources.tables import RACE_ENTRIES, RACE_ENTRY_SCHEMA, table_path
from paddock.streaming import deliveries


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered table, be it one Parquet file or a folder of part files."""
    # A stream reads a plain path as a folder only; as a pattern it may name a file too.
    path = table_path(folder, RACE_ENTRIES)
    return spark.readStream.schema(RACE_ENTRY_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


def entry_upsert_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The upsert table after all deliveries: one row per entry, its current version."""
    base = base or work_path(spark, "entry_upsert_stream")
    deliveries.upsert_entries(_stream(spark, folder), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    deliveries.merge_changes(spark, f"{base}/table")
    return deliveries.current_view(spark, f"{base}/table")


def entry_validation_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The quarantine table after all deliveries: failing rows with reasons."""
    base = base or work_path(spark, "entry_validation_stream")
    q = deliveries.validate_stream(_stream(spark, folder), f"{base}/quarantine", f"{base}/clean", f"{base}/checkpoint")
    q.awaitTermination()
    failed = split_entries(spark.createDataFrame([], RACE_ENTRY_SCHEMA))[1]
    return deliveries.batch_view(spark, f"{base}/quarantine", failed.schema).select("entry_id", "delivered_at", "reasons")


def _form(spark: SparkSession, folder: str, kind: str, base: str | None) -> DataFrame:
    base = base or work_path(spark, f"{kind}_form_stream")
    q = deliveries.form_stream(_stream(spark, folder), f"{base}/log", f"{base}/results", f"{base}/checkpoint", kind)
    q.awaitTermination()
    return deliveries.form_view(spark, f"{base}/results", kind)


def horse_form_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Current horse placing counts of every entry after all deliveries."""
    return _form(spark, folder, "horse", base)


def jockey_form_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Current jockey-surface placing counts of every entry after all deliveries."""
    return _form(spark, folder, "jockey", base)
