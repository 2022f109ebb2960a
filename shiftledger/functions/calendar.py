"""Calendar expressions: date keys, names and ISO parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar bounds of the date dimension (both inclusive).
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2026-12-31"


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd, by arithmetic rather than formatting."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_start(d: Column) -> Column:
    """The first day of the month of ``d``."""
    return F.trunc(d, "month")


def padded_day_name(d: Column) -> Column:
    """English day name blank-padded to nine characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def padded_month_name(d: Column) -> Column:
    """English month name blank-padded to nine characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def iso_weekday(d: Column) -> Column:
    """ISO weekday: Monday is 1, Sunday is 7."""
    return (F.weekday(d) + 1).cast("int")


def iso_year(d: Column) -> Column:
    """The ISO week-numbering year (29-31 Dec 2025 belong to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")
