"""Code-to-category expressions and outcome indicators."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import as_col
from paddock.racing import TRACK_TYPE_DEFAULT, TRACK_TYPE_RULES


def code_bucket(c: str | Column, rules=TRACK_TYPE_RULES, default: str = TRACK_TYPE_DEFAULT) -> Column:
    """Map an integer code to a label by inclusive ranges; unmatched and null give ``default``."""
    c = as_col(c)
    expr = None
    for label, ranges in rules:
        cond = None
        for lo, hi in ranges:
            part = c.between(lo, hi)
            cond = part if cond is None else (cond | part)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def track_type(c: str | Column = "track_cd") -> Column:
    return code_bucket(c)


def cap_outcome(c: str | Column, top: int) -> Column:
    """The place when it is at most ``top``, else null."""
    c = as_col(c)
    return F.when(c <= top, c)


def place_indicator(c: str | Column, place: int) -> Column:
    """1 when the value equals ``place``, else 0 (null included)."""
    return F.when(as_col(c) == place, F.lit(1)).otherwise(F.lit(0))


def one_hot_columns(c: str | Column, places: Sequence[int], prefix: str = "rank_") -> list[Column]:
    return [place_indicator(c, p).alias(f"{prefix}{p}") for p in places]
