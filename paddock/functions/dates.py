"""Date expressions built from the two-digit year, month and day of an entry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import as_col

CENTURY = 2000


def full_year(year: str | Column) -> Column:
    return as_col(year) + F.lit(CENTURY)


def pad2(c: str | Column) -> Column:
    """Decimal text with a leading zero below 10 (1 -> '01', 12 -> '12')."""
    c = as_col(c)
    return F.when(c < 10, F.concat(F.lit("0"), c.cast("string"))).otherwise(c.cast("string"))


def race_date(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """Calendar date (2000 + year, month, day); an impossible date fails the job."""
    return F.make_date(full_year(year), as_col(month), as_col(day))


def is_calendar_date(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """True when (2000 + year, month, day) names a real day; never fails."""
    text = F.format_string("%04d-%02d-%02d", full_year(year), as_col(month), as_col(day))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def is_yyyymmdd(c: str | Column) -> Column:
    """True when an integer is a valid yyyyMMdd date."""
    text = as_col(c).cast("string")
    ok = text.rlike("^[0-9]{8}$") & F.try_to_date(text, "yyyyMMdd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def epoch_day(date: str | Column) -> Column:
    """Days since 1970-01-01: the ordering key of range frames."""
    return F.unix_date(as_col(date))


def day_order(date: str | Column) -> Column:
    """What windows order days by: the epoch day of the date column named ``date``, or a column that holds epoch days already.

    Windows that name one such column share its sort.
    """
    return epoch_day(date) if isinstance(date, str) else date


def age_in_months(dob: str | Column, year: str | Column, month: str | Column) -> Column:
    """(2000 + year - birth year) * 12 + (month - birth month), from yyyyMMdd digits."""
    text = as_col(dob).cast("string")
    birth_year = F.substring(text, 1, 4).cast("double")
    birth_month = F.substring(text, 5, 2).cast("double")
    return (full_year(year).cast("double") - birth_year) * 12 + (as_col(month).cast("double") - birth_month)


def underscore_date(date: str | Column) -> Column:
    """Date as yyyy_MM_dd text."""
    return F.date_format(as_col(date), "yyyy_MM_dd")
