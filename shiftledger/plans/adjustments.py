"""Pay adjustments that fall due after a month has been closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.plans.staging import PUNCH_KEY, flagged_punches
from shiftledger.schemas import PUNCH_COLUMNS

# A month closes at the start of this day of the next month.
CLOSING_DAY = 6


def month_close(day: Column) -> Column:
    """When the month of ``day`` is closed."""
    return F.date_add(F.add_months(F.trunc(day, "month"), 1), CLOSING_DAY - 1).cast("timestamp_ntz")


def closed_month_adjustments(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Punches and hours per employee and month at the close and now, where they differ.

    Each punch's latest copy, and its latest copy loaded before its own month
    closed, come out of one aggregate: the greatest copy in load order, over
    all copies and over those in time.  So the punches are shuffled once.
    """
    accepted = flagged_punches(raw_punches, raw_employees).where("NOT _excluded")
    others = [f"_raw_{c}" for c in PUNCH_COLUMNS if c not in PUNCH_KEY]
    copy = F.struct("loaded_at", "source_file", *others, "hours_worked")
    in_time = F.col("loaded_at") < month_close(F.col("punch_apply_date"))
    # The work date's text stands for the date, as the rows are partitioned by it.
    states = accepted.groupBy("client_employee_id", "_raw_apply_date", "punch_in_datetime").agg(
        F.max(copy).alias("current"), F.max(F.when(in_time, copy)).alias("closed"))
    month = F.trunc(F.col("_raw_apply_date").cast("date"), "month").alias("month")

    def hours(state: str) -> Column:
        return F.coalesce(F.sum(f"{state}.hours_worked"), F.lit(0)).cast("decimal(15,2)").alias(f"{state}_hours")

    months = states.groupBy("client_employee_id", month).agg(
        F.count("closed").alias("closed_punches"), F.count("current").alias("current_punches"),
        hours("closed"), hours("current"))
    changed = (F.col("closed_punches") != F.col("current_punches")) | (F.col("closed_hours") != F.col("current_hours"))
    return months.where(changed).withColumn(
        "adjustment_hours", (F.col("current_hours") - F.col("closed_hours")).cast("decimal(16,2)"))
