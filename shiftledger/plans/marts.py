"""Mart models: the calendar, the employee dimension and daily attendance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions import calendar as cal
from shiftledger.functions import employees as emp
from shiftledger.schemas import DIM_EMPLOYEES, FACT_ATTENDANCE

# Grace period, in minutes, before a punch counts as late, early or overtime.
GRACE_MINUTES = 5

FACT_KEY = ["client_employee_id", "date_key", "department_name"]


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- calendar

def build_dim_date(spark: SparkSession, start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated on executors."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("d")).select(
        cal.date_key(F.col("d")).alias("date_key"),
        F.col("d").alias("date_actual"),
        cal.padded_day_name(F.col("d")).alias("day_name"),
        cal.iso_weekday(F.col("d")).alias("day_of_week"),
        F.dayofmonth("d").alias("day_of_month"),
        F.month("d").alias("month_actual"),
        cal.padded_month_name(F.col("d")).alias("month_name"),
        F.quarter("d").alias("quarter"),
        cal.iso_year(F.col("d")).alias("year"),
        (F.weekday("d") >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        (F.col("d") == F.last_day("d")).alias("is_last_day_of_month"),
    )


def in_calendar(date_col, start=cal.CALENDAR_START, end=cal.CALENDAR_END):
    """Whether a date falls in the calendar.

    The calendar is a gap-free run of days, so membership is a range
    predicate: no join with the date dimension is needed, and the predicate
    prunes month partitions and Parquet row groups.
    """
    return date_col.between(F.lit(as_date(start)), F.lit(as_date(end)))


# ---------------------------------------------------------------- employees

def build_dim_employees(stg_employees: DataFrame, as_of) -> DataFrame:
    """The employee dimension from staged employees, tenure counted to ``as_of``."""
    s = stg_employees
    end = F.coalesce(F.col("term_date"), F.lit(as_date(as_of)))
    derived = {
        "fullname": emp.full_name(F.col("first_name"), F.col("middle_name"), F.col("last_name")),
        "tenure": emp.tenure_truncated(F.col("recent_hire_date"), end),
        "is_active": F.col("active_status"),
        "is_rehired": emp.rehired_flag(F.col("hire_date"), F.col("recent_hire_date")),
        "is_early_attrition": emp.early_attrition_flag(F.col("recent_hire_date"), F.col("term_date")),
    }
    return s.select(*[derived.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                      for f in DIM_EMPLOYEES.fields])


def refresh_open_tenure(dim: DataFrame, as_of) -> DataFrame:
    """Recompute tenure to ``as_of`` for rows with a recent hire date and no termination date."""
    recomputed = emp.tenure_truncated(F.col("recent_hire_date"), F.lit(as_date(as_of)))
    return dim.withColumn("tenure", F.when(F.col("term_date").isNull() & F.col("recent_hire_date").isNotNull(), recomputed)
                          .otherwise(F.col("tenure")).cast("int"))


# ---------------------------------------------------------------- attendance

def eligible_punches(stg_timesheets: DataFrame, dim_employees: DataFrame,
                     start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> DataFrame:
    """Staged punches of employees in the dimension, on calendar days, with date_key."""
    in_range = stg_timesheets.filter(in_calendar(F.col("punch_apply_date"), start, end))
    ids = dim_employees.select("client_employee_id")
    known = in_range.join(ids, "client_employee_id", "left_semi")
    return known.withColumn("date_key", cal.date_key(F.col("punch_apply_date")))


def aggregate_attendance(punches: DataFrame) -> DataFrame:
    """Daily attendance per employee, date key and department (NULL is a group).

    One hash aggregate with map-side partial aggregation; each punch is judged
    alone against its own schedule, with strict comparisons and a grace period.
    """
    grace = F.expr(f"INTERVAL {GRACE_MINUTES} MINUTES")
    p_in, p_out = F.col("punch_in_datetime"), F.col("punch_out_datetime")
    s_start, s_end = F.col("scheduled_start_datetime"), F.col("scheduled_end_datetime")
    late = p_in > s_start + grace
    early = p_out < s_end - grace
    overtime = (p_out - p_in) > (s_end - s_start) + grace
    agg = punches.groupBy(*FACT_KEY).agg(
        F.max("home_department_name").alias("home_department_name"),
        F.count(F.lit(1)).alias("total_punches"),
        F.sum("hours_worked").alias("total_hours_worked"),
        F.min(p_in).alias("first_punch_in"),
        F.max(p_out).alias("last_punch_out"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_arrival_count"),
        F.count_if(F.coalesce(early, F.lit(False))).alias("early_departure_count"),
        F.count_if(F.coalesce(overtime, F.lit(False))).alias("overtime_count"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("source_file").alias("source_file"),
    )
    return agg.select(*[F.col(f.name).cast(f.dataType) for f in FACT_ATTENDANCE.fields])


def build_fact_attendance(stg_timesheets: DataFrame, dim_employees: DataFrame,
                          start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> DataFrame:
    return aggregate_attendance(eligible_punches(stg_timesheets, dim_employees, start, end))
