"""Composite keys: horse, jockey and surface, race."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.dates import pad2
from paddock.functions.text import as_col, fill_null, null_if_missing
from paddock.racing import FILL_TOKEN, HORSE_KEY_PARTS


def concat_key(parts: Sequence[str | Column], null_token: str | None = None, missing_tokens: Sequence[str] = ()) -> Column:
    """Parts joined with no separator.

    With ``null_token`` None a null part makes the key null; otherwise a null part,
    or one equal to a ``missing_tokens`` value, is written as ``null_token``.
    """
    cols = [as_col(p) for p in parts]
    if null_token is not None:
        if missing_tokens:
            cols = [null_if_missing(c, missing_tokens) for c in cols]
        cols = [fill_null(c, null_token) for c in cols]
    return F.concat(*cols)


def horse_key(null_token: str | None = FILL_TOKEN, missing_tokens: Sequence[str] = (), parts: Sequence[str] = HORSE_KEY_PARTS) -> Column:
    """Name, breeder, sire and dam concatenated: the identity of a horse."""
    return concat_key(parts, null_token, missing_tokens)


def pair_key(left: str | Column, right: str | Column, sep: str = "_", null_token: str = FILL_TOKEN) -> Column:
    return F.concat(fill_null(left, null_token), F.lit(sep), fill_null(right, null_token))


def compact_race_key(year: str | Column, month: str | Column, day: str | Column, place: str | Column, race_num: str | Column, sep: str = "") -> Column:
    """Year as stored, padded month, unpadded day, place, padded race number.

    With the default empty separator, day 1 at place 11 and day 11 at place 1
    give the same key; pass ``sep`` to keep races apart.
    """
    return F.concat_ws(
        sep,
        as_col(year).cast("string"),
        pad2(month),
        as_col(day).cast("string"),
        as_col(place).cast("string"),
        pad2(race_num),
    )
