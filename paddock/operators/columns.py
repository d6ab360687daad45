"""Column-level operators: naming, dropping, selecting and casting."""

from __future__ import annotations

import re
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.text import is_decimal_text, null_if_missing
from paddock.racing import MISSING_TOKENS


def mapping_names(mapping: DataFrame, width: int, position: str = "position", name: str = "col_name") -> list[str]:
    """Column names ordered by position, checked against the table width.

    The mapping is a small table (one row per column), so it is read on the
    driver.  It must hold positions 1..width exactly once and no repeated name.
    """
    rows = mapping.select(position, name).collect()
    positions = sorted(r[position] for r in rows)
    if positions != list(range(1, width + 1)):
        raise ValueError(f"column mapping positions {positions[:5]}... do not match {width} columns")
    names = [r[name] for r in sorted(rows, key=lambda r: r[position])]
    if len(set(names)) != len(names):
        raise ValueError("column mapping repeats a column name")
    return names


def apply_column_mapping(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rename columns by position from a ``(position, col_name)`` table."""
    return df.toDF(*mapping_names(mapping, len(df.columns)))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop listed columns, failing when one is absent."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*cols)


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name contains a match of ``pattern``."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def select_affixed(df: DataFrame, cols: Sequence[str], prefix: str = "p_", suffix: str = "_0") -> DataFrame:
    """Select ``cols`` once each, renamed ``<prefix><col><suffix>``."""
    seen = list(dict.fromkeys(cols))
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in seen])


def normalize_missing(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Text equal to a missing token becomes null; NaN doubles become null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(null_if_missing(f.name, tokens).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def cast_columns(df: DataFrame, types: Mapping[str, str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Strict casts to numbers: missing tokens become null, text other than a plain decimal number fails the job."""
    out = []
    for f in df.schema.fields:
        if f.name in types:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType) and types[f.name] != "string":
                c = null_if_missing(c, tokens)
                wrong = F.raise_error(F.concat(F.lit(f"{f.name} cannot be cast to a number: "), c)).cast("string")
                c = F.when(c.isNull() | is_decimal_text(c), c).otherwise(wrong)
            out.append(c.cast(types[f.name]).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
