"""Daily attendance as an earlier refresh produced it, beside the correct figures.

That refresh joined an employee-day's rows once for each department it had
punches in, so counts and hours came out multiplied, and it replaced old rows by
an equality that a missing department never meets.  Reports from that time can
only be reconciled with its figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.operators.merge import rows_after_cursor
from shiftledger.plans.marts import FACT_KEY, aggregate_attendance

_DAY = ["client_employee_id", "date_key"]

# Measures of the fact, and their names on the old side.
_MEASURES = {"total_punches": "old_punches", "total_hours_worked": "old_hours_worked",
             "late_arrival_count": "old_late_arrival_count", "early_departure_count": "old_early_departure_count",
             "overtime_count": "old_overtime_count"}


def _multiplied(fact: DataFrame) -> DataFrame:
    """Fact rows with every measure times ``_departments``."""
    return fact.select(*FACT_KEY, *((F.col(c) * F.col("_departments")).alias(old) for c, old in _MEASURES.items()))


def fanout_fact(earlier: DataFrame, punches: DataFrame, fact: DataFrame) -> DataFrame:
    """The multiplied fact: built from ``earlier``, then refreshed with the punches loaded after it.

    ``earlier`` is the correct fact of the first build; ``punches`` are all that count now, ``fact`` their attendance.
    """
    built = _multiplied(earlier.withColumn("_departments", F.count(F.lit(1)).over(Window.partitionBy(*_DAY))))
    new = rows_after_cursor(punches, earlier.agg(F.max("loaded_at")).first()[0])
    departments = new.select(*FACT_KEY).distinct().groupBy(*_DAY).agg(F.count(F.lit(1)).alias("_departments"))
    refreshed = _multiplied(fact.join(departments, _DAY))
    # A plain equality, as then: an old row without a department is never replaced.
    return built.join(refreshed.select(*FACT_KEY), FACT_KEY, "left_anti").unionByName(refreshed)


def beside_fanout(earlier: DataFrame, punches: DataFrame) -> DataFrame:
    """Each employee, day and department of either fact with the old rows' sums and the correct measures."""
    fact = aggregate_attendance(punches)
    old = fanout_fact(earlier, punches, fact).withColumn("_old", F.lit(1))
    both = old.unionByName(fact.select(*FACT_KEY, *_MEASURES), allowMissingColumns=True)
    kinds = {c: "decimal(25,2)" if "hours" in c else "bigint" for c in _MEASURES.values()}
    pairs = [x for c, before in _MEASURES.items() for x in (
        F.sum(before).cast(kinds[before]).alias(before), F.max(c).alias(c))]
    return both.groupBy(*FACT_KEY).agg(F.count("_old").alias("old_rows"), *pairs)
