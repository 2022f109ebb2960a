"""Derived employee fields: full name, tenure, rehire and early attrition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per tenure year and the early-attrition window, in days.
DAYS_PER_YEAR = 365
EARLY_ATTRITION_DAYS = 180


def full_name(first: Column, middle: Column, last: Column) -> Column:
    """Parts joined by single spaces, skipping NULL but not '' parts."""
    return F.concat_ws(" ", first, middle, last)


def tenure_truncated(start: Column, end: Column) -> Column:
    """Whole 365-day years from ``start`` to ``end``, truncated toward zero."""
    return (F.datediff(end, start) / F.lit(DAYS_PER_YEAR)).cast("int")


def tenure_floored(start: Column, end: Column) -> Column:
    """Whole 365-day years from ``start`` to ``end``, rounded down."""
    return F.floor(F.datediff(end, start) / F.lit(DAYS_PER_YEAR)).cast("int")


def rehired_flag(hire: Column, recent_hire: Column) -> Column:
    """False only when both dates are equal; a NULL date counts as rehired."""
    return F.when(hire == recent_hire, F.lit(False)).otherwise(F.lit(True))


def early_attrition_flag(recent_hire: Column, term: Column) -> Column:
    """Terminated fewer than 180 days after the recent hire; never NULL."""
    return F.coalesce(F.datediff(term, recent_hire) < F.lit(EARLY_ATTRITION_DAYS), F.lit(False))
