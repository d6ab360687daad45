"""Categorical encoding: null fills, fitted code dictionaries and their use.

A dictionary is a DataFrame ``(column_name, value, code)``.  ``code`` is the
number of distinct values of that column sorting before ``value`` in Unicode
code-point order, which is Spark's default (binary) string order.  Fitting
never brings values to the driver: codes come from a distributed sort
(:func:`paddock.operators.ordering.dense_codes`).  Applying a dictionary
depends on its counted size per column: a few dozen values become a literal
map lookup, a size proven small is a broadcast join, and a large dictionary
(such as the horse key) is joined by shuffle.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.ordering import dense_codes
from paddock.racing import FILL_TOKEN, NON_CATEGORICAL_TEXT
from paddock.session import materialize

# Dictionaries with at most this many values for one column are broadcast.
BROADCAST_CODES = 2_000_000
# Dictionaries with at most this many values become a literal map in the plan:
# no join and no broadcast job, and a lookup scans only a few entries.
INLINE_CODES = 64


def text_columns(df: DataFrame, exclude: Iterable[str] = NON_CATEGORICAL_TEXT) -> list[str]:
    """Names of the string columns of ``df``, minus ``exclude``, in column order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def fill_categoricals(df: DataFrame, cols: Sequence[str] | None = None, token: str = FILL_TOKEN) -> DataFrame:
    """Replace nulls in the given text columns (default: every text column) by ``token``."""
    cols = text_columns(df, ()) if cols is None else list(cols)
    wanted = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(token)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def category_values(df: DataFrame, cols: Sequence[str], token: str = FILL_TOKEN) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs of the given columns, nulls read as ``token``.

    The unpivot runs before a map-side distinct, so only the distinct values of
    each partition cross the shuffle.
    """
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(token)).alias(c) for c in cols])
    return filled.unpivot([], list(cols), "column_name", "value").distinct()


def fit_category_codes(df: DataFrame, cols: Sequence[str], token: str = FILL_TOKEN) -> DataFrame:
    """The code dictionary of ``cols``: one row per column and distinct value, codes from 0."""
    codes = dense_codes(category_values(df, cols, token), "column_name", "value", "code")
    return materialize(codes.select("column_name", "value", "code"))


def save_category_codes(codes: DataFrame, path: str, saved_at=None) -> None:
    """Write a dictionary as Parquet with the time it was saved."""
    stamp = F.current_timestamp() if saved_at is None else F.lit(saved_at)
    codes.withColumn("saved_at", stamp.cast("timestamp_ntz")).write.mode("errorifexists").parquet(path)


def saved_codes(codes: DataFrame) -> DataFrame:
    """A stored dictionary reduced to one code per (column_name, value)."""
    return codes.select("column_name", "value", F.col("code").cast("int").alias("code")).dropDuplicates(["column_name", "value"])


def dictionary_sizes(codes: DataFrame) -> dict[str, int]:
    """Values per column of a dictionary: one small row per column."""
    return {r["column_name"]: r["n"] for r in codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], token: str = FILL_TOKEN, broadcast_limit: int | None = None, last: str | None = None, join_on: dict[str, str] | None = None, row_key: str | None = None) -> DataFrame:
    """Replace each value of ``cols`` by its dictionary code; unknown values become null.

    Nulls are read as ``token`` first.  A column whose dictionary holds at most
    ``INLINE_CODES`` values is looked up in a literal map; up to
    ``broadcast_limit`` values it is joined by broadcast; beyond that by
    shuffle.  ``last`` names a column to join after all others, so that a large
    shuffle join leaves the result hash-partitioned by it for a later window.
    ``join_on`` maps a column to a never-null column holding the same text,
    which the join then uses as its key, so that a later window on that
    column reuses the join's partitioning.  With ``row_key`` (a column unique
    per row), two or more large dictionaries other than ``last`` are applied
    together: their values are unpivoted onto narrow rows, coded in one join
    and pivoted back, so the wide rows are shuffled once instead of once per
    column.
    """
    join_on = join_on or {}
    broadcast_limit = BROADCAST_CODES if broadcast_limit is None else broadcast_limit
    sizes = dictionary_sizes(codes)
    inline = [c for c in cols if sizes.get(c, 0) <= INLINE_CODES]
    maps: dict[str, list] = {c: [] for c in inline}
    if inline:
        for r in codes.where(F.col("column_name").isin(inline)).collect():
            maps[r["column_name"]] += [F.lit(r["value"]), F.lit(r["code"]).cast("int")]
    out = df.select(*[
        (F.try_element_at(F.create_map(*maps[c]), F.coalesce(F.col(c).cast("string"), F.lit(token))) if maps[c] else F.lit(None).cast("int")).alias(c)
        if c in maps else F.col(c)
        for c in df.columns
    ])
    joined = [c for c in cols if c not in maps]
    large = [c for c in joined if c != last and sizes.get(c, 0) > broadcast_limit]
    if row_key and len(large) > 1:
        out = _apply_large_together(out, codes, large, row_key, token)
        joined = [c for c in joined if c not in large]
    order = [c for c in joined if c != last] + ([last] if last in joined else [])
    for c in order:
        d = codes.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        if sizes.get(c, 0) <= broadcast_limit:
            d = F.broadcast(d)
        if c in join_on:
            out = out.join(d, F.col(join_on[c]) == F.col(f"_v_{c}"), "left")
        else:
            key = F.coalesce(F.col(c).cast("string"), F.lit(token))
            out = out.withColumn(f"_k_{c}", key).join(d, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left").drop(f"_k_{c}")
        out = out.withColumn(c, F.col(f"_code_{c}")).drop(f"_v_{c}", f"_code_{c}")
    return out.select(*df.columns)


def _apply_large_together(df: DataFrame, codes: DataFrame, cols: Sequence[str], row_key: str, token: str) -> DataFrame:
    """Code several large-dictionary columns with one join on narrow unpivoted rows."""
    narrow = df.select(row_key, *[F.coalesce(F.col(c).cast("string"), F.lit(token)).alias(c) for c in cols])
    values = narrow.unpivot([row_key], list(cols), "column_name", "value")
    coded = values.join(codes.where(F.col("column_name").isin(list(cols))), ["column_name", "value"], "left")
    wide = coded.groupBy(row_key).pivot("column_name", list(cols)).agg(F.first("code"))
    renamed = wide.select(F.col(row_key).alias("_row"), *[F.col(c).alias(f"_code_{c}") for c in cols])
    out = df.join(renamed, F.col(row_key) == F.col("_row"), "left")
    return out.select(*[F.col(f"_code_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def label_encode(df: DataFrame, cols: Sequence[str], token: str = FILL_TOKEN, last: str | None = None, row_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit codes on ``df`` itself and apply them; returns ``(encoded, dictionary)``."""
    codes = fit_category_codes(df, cols, token)
    return apply_codes(df, codes, cols, token, last=last, row_key=row_key), codes
