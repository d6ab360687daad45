"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("race_entries", "column_mapping", "category_codes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 3) -> str:
    """Empty when both results hold the same rows (in any order); else a short report."""
    s_cols, s = spark_rows(df)
    d_cols, d = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s == d:
        return ""
    only_s = list((s - d).elements())[:show]
    only_d = list((d - s).elements())[:show]
    return f"{sum((s - d).values())} rows only in Spark, {sum((d - s).values())} only in SQL; e.g. {only_s} / {only_d}"
