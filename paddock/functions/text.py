"""Text column expressions: missing tokens, fills and substring markers."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.racing import MISSING_TOKENS


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else the text."""
    c = as_col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def fill_null(c: str | Column, token: str) -> Column:
    return F.coalesce(as_col(c), F.lit(token))


def contains_any(c: str | Column, markers: Iterable[str]) -> Column:
    """True when the text holds any marker as an exact substring; null text gives False."""
    c = as_col(c)
    hit = reduce(lambda a, b: a | b, [F.contains(c, F.lit(m)) for m in markers])
    return F.coalesce(hit, F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """True for plain decimal numbers such as ``0.4``, ``-0.1`` or ``12``; null gives False."""
    return F.coalesce(as_col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))
