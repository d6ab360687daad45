"""The cleaning stage: current entries to numeric model inputs, and its monitoring counts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import codes, dates, keys
from paddock.operators import columns, encoding, filters, history
from paddock.operators.versions import current_entries as latest_entries
from paddock.plans.common import current, entries, loose_horse_key
from paddock.racing import (
    CAP_MARGIN,
    CATEGORICAL_COLUMNS,
    FILL_TOKEN,
    MISSING_TOKENS,
    NON_CATEGORICAL_TEXT,
    UNUSED_EXPORT_COLUMNS,
    WARMUP_DAYS,
)
from paddock.session import materialize, store, work_path
from paddock.sources import tables

# Columns encoded with a stored dictionary when a fit is reused.
SAVED_CODE_COLUMNS = ("place", "field", "field_cond", "weather", "sex", "leg_typ", "track_type")


def prepare_entries(df: DataFrame) -> DataFrame:
    """Everything the cleaning stage does before encoding, on current entries.

    Missing tokens and NaN become null; jump courses and unusable statuses go;
    date parts, the horse key, strict casts, track type and age in months are
    added; unused export columns, the status and the delivery time are dropped.
    """
    df = columns.normalize_missing(df, MISSING_TOKENS)
    df = filters.usable_entries(df)
    df = df.select(
        *[c for c in df.columns if c != "horse_name"],
        F.col("horse_name").alias("horse_name_original"),
        keys.horse_key(FILL_TOKEN).alias("horse_name"),
        dates.full_year("year").cast("string").alias("year_yyyy"),
        dates.pad2("month").alias("month_mm"),
        dates.pad2("day").alias("day_dd"),
        codes.track_type("track_cd").alias("track_type"),
        dates.age_in_months("dob", "year", "month").alias("age_month"),
    )
    df = columns.cast_columns(df, {"time_diff": "double", "total_horses": "double", "dob": "string"})
    df = columns.drop_columns(df, [*UNUSED_EXPORT_COLUMNS, "delivered_at"])
    order = [c for c in tables.RACE_ENTRY_SCHEMA.names if c in df.columns]
    return df.select(*order, "year_yyyy", "month_mm", "day_dd", "horse_name_original", "track_type", "age_month")


def categorical_columns(df: DataFrame) -> list[str]:
    """Text columns that are encoded: all but the date parts, the saved name and the birth date."""
    return encoding.text_columns(df, (*NON_CATEGORICAL_TEXT, "dob"))


def clean(df: DataFrame, dictionary: DataFrame | None = None, keep_text: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(cleaned, dictionary)`` from current entries.

    The prepared rows are written down once, since both the fit and the
    encoding read them.
    """
    return encode_prepared(store(prepare_entries(df)), dictionary, keep_text)


def encode_prepared(prepared: DataFrame, dictionary: DataFrame | None = None, keep_text: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(cleaned, dictionary)`` from prepared rows.

    Codes are fitted on these rows unless ``dictionary`` pins them.  The horse key is joined last, so the result stays partitioned
    by it for the history windows; other large dictionaries are applied
    together by entry_id, which is unique among current entries.  Each column of ``keep_text`` is also kept
    as text, as ``_text_<col>``, for grouping on values a pinned dictionary
    may lack.
    """
    cats = categorical_columns(prepared)
    if dictionary is None:
        dictionary = encoding.fit_category_codes(prepared, cats)
    texts = prepared.select("*", *[F.col(c).alias(f"_text_{c}") for c in keep_text])
    join_on = {"horse_name": "_text_horse_name"} if "horse_name" in keep_text else None
    encoded = encoding.apply_codes(texts, dictionary, cats, last="horse_name", join_on=join_on, row_key="entry_id")
    return encoded, dictionary


def clean_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, filtered and encoded current entries."""
    return clean(current(spark, folder))[0]


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each categorical text value replaced by its code among the column's sorted distinct values."""
    # The stored table is read twice (fit, then encode): a scan is cheaper than a copy.
    # Delivered rows repeat, so a row's place in its file tells it apart when large dictionaries are applied together.
    df = entries(spark, folder).withColumn("place_in_file", F.struct("_metadata.file_path", "_metadata.row_index"))
    encoded, _ = encoding.label_encode(df, CATEGORICAL_COLUMNS, row_key="place_in_file")
    return encoded.select("entry_id", "delivered_at", *CATEGORICAL_COLUMNS)


def fit_category_codes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the dictionary of the categorical columns and save it as a Parquet table.

    The table is written to ``path``, or below the session's shared work folder,
    and returned as read back from storage.
    """
    path = path or work_path(spark, "category_codes")
    dictionary = encoding.fit_category_codes(entries(spark, folder), CATEGORICAL_COLUMNS)
    encoding.save_category_codes(dictionary, path)
    return spark.read.parquet(path).select("column_name", "value", "code")


def encode_with_saved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Categories encoded with the stored dictionary; values it lacks get null."""
    df = entries(spark, folder).withColumn("track_type", codes.track_type("track_cd"))
    dictionary = encoding.saved_codes(tables.category_codes(spark, folder))
    encoded = encoding.apply_codes(df, dictionary, SAVED_CODE_COLUMNS)
    return encoded.select("entry_id", "delivered_at", *SAVED_CODE_COLUMNS)


def checkpoint_counts(raw: DataFrame, margin: int = CAP_MARGIN, warmup_days: int = WARMUP_DAYS) -> DataFrame:
    """Row counts at each checkpoint of the cleaning and training stages.

    input_rows, current_rows, after_track_filter, after_status_filter,
    distinct_horses, surplus_same_day (rows minus distinct horse-days),
    max_starts (M), after_cap (each horse's latest M - 3 rows) and after_warmup
    (capped rows dated after their earliest date plus the warm-up days).
    """
    spark = raw.sparkSession
    first = raw.agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("entry_id").alias("current_rows")).first()
    cur = filters.exclude_codes(latest_entries(raw))
    track_rows = cur.count()
    rows = materialize(filters.status_filter(cur).select("entry_id", loose_horse_key().alias("horse_key"), dates.race_date().alias("date")))
    m = history.largest_group(rows, ["horse_key"])
    if m > history.HOT_GROUP_ROWS:
        kept = history.position_recency(rows, ["horse_key"], "date")
    else:
        kept = rows.withColumn("_recent", history.recency_position(["horse_key"], "date"))
    stats = rows.agg(
        F.count(F.lit(1)).alias("after_status_filter"),
        F.count_distinct("horse_key").alias("distinct_horses"),
        F.count_distinct("horse_key", "date").alias("_horse_days"),
    ).first()
    capped = kept.where(F.col("_recent") <= m - margin)
    cap_stats = capped.agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("d0")).first()
    after_warmup = 0
    if cap_stats["d0"] is not None:
        after_warmup = filters.warmup_trim(capped, "date", warmup_days, start=cap_stats["d0"]).count()
    values = [
        ("input_rows", first["input_rows"]),
        ("current_rows", first["current_rows"]),
        ("after_track_filter", track_rows),
        ("after_status_filter", stats["after_status_filter"]),
        ("distinct_horses", stats["distinct_horses"]),
        ("surplus_same_day", stats["after_status_filter"] - stats["_horse_days"]),
        ("max_starts", m),
        ("after_cap", cap_stats["n"]),
        ("after_warmup", after_warmup),
    ]
    return spark.createDataFrame([(k, int(v)) for k, v in values], "checkpoint string, value bigint")


def cleaning_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring counts of a run over the delivered entries."""
    return checkpoint_counts(entries(spark, folder))
