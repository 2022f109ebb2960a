"""Full builds of the staging and mart models from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions import calendar as cal
from shiftledger.functions.calendar import CALENDAR_END, CALENDAR_START
from shiftledger.operators.merge import ntz_literal
from shiftledger.plans import incremental as I
from shiftledger.plans import marts, staging
from shiftledger.session import materialized, new_run_dir
from shiftledger.sources.store import TableStore
from shiftledger.schemas import EMPLOYEE_COLUMNS, PUNCH_COLUMNS
from shiftledger.sources.tables import EMPLOYEE_FEED, PUNCH_FEED, read_table

# The date tenure is counted to when a build does not say otherwise.
DEFAULT_AS_OF = "2026-12-31"


def _feed(spark: SparkSession, root: str, name: str, columns: list[str], loaded_before) -> DataFrame:
    df = read_table(spark, root, name, columns + ["loaded_at", "source_file"])
    if loaded_before is not None:
        df = df.filter(F.col("loaded_at") < ntz_literal(loaded_before))
    return df


def employee_feed(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    """Raw employee rows, optionally only those loaded before a time."""
    return _feed(spark, root, EMPLOYEE_FEED, EMPLOYEE_COLUMNS, loaded_before)


def punch_feed(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    """Raw timesheet rows, optionally only those loaded before a time."""
    return _feed(spark, root, PUNCH_FEED, PUNCH_COLUMNS, loaded_before)


def employee_ids(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    """Only the id column of the employee feed (for the known-employee filter)."""
    df = read_table(spark, root, EMPLOYEE_FEED, ["client_employee_id", "loaded_at"])
    if loaded_before is not None:
        df = df.filter(F.col("loaded_at") < ntz_literal(loaded_before))
    return df.select("client_employee_id")


# ---------------------------------------------------------------- builds

def stg_employees(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    return staging.stage_employees(employee_feed(spark, root, loaded_before))


def stg_timesheets(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    return staging.stage_timesheets(punch_feed(spark, root, loaded_before),
                                    employee_ids(spark, root, loaded_before))


def dim_employees(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, loaded_before=None) -> DataFrame:
    return marts.build_dim_employees(stg_employees(spark, root, loaded_before), as_of)


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return marts.build_dim_date(spark, start, end)


def fact_attendance(spark: SparkSession, root: str, loaded_before=None) -> DataFrame:
    dim_ids = stg_employees(spark, root, loaded_before).select("client_employee_id")
    return marts.build_fact_attendance(stg_timesheets(spark, root, loaded_before), dim_ids)


# ---------------------------------------------------------------- registered queries

def _new_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, purpose))


def stg_employees_build(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned, one-row-per-employee staging table over the whole feed.

    Publishes the table keyed by employee id together with its quarantined
    rejects in one commit, and returns the published table.
    """
    store = _new_store(spark, "stg-employees")
    feed = employee_feed(spark, root)
    store.publish({I.STG_EMPLOYEES: {"df": staging.stage_employees(feed)},
                   I.STG_EMPLOYEES_REJECTS: {"df": staging.employee_rejects(feed)}})
    return store.read(I.STG_EMPLOYEES)


def stg_employees_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw employee rows that cannot be typed, with the failing fields."""
    return staging.employee_rejects(employee_feed(spark, root))


def stg_timesheets_build(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed, deduplicated punches of known employees.

    Publishes the table partitioned by apply month together with the
    quarantined rejects in one commit, and returns the published table.
    """
    store = _new_store(spark, "stg-timesheets")
    staged, rejects = I.first_staged_punches(
        store, staging.settled_punches(punch_feed(spark, root), employee_ids(spark, root)))
    store.publish({I.STG_TIMESHEETS: staged, I.STG_TIMESHEETS_REJECTS: {"df": rejects}})
    return store.read(I.STG_TIMESHEETS)


def stg_timesheets_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Known employees' punches with shaped-right but impossible values."""
    return staging.punch_rejects(punch_feed(spark, root), employee_ids(spark, root))


def dim_employees_build(spark: SparkSession, root: str) -> DataFrame:
    """The employee dimension with tenure counted to the default as-of date, published keyed by id."""
    store = _new_store(spark, "dim-employees")
    stg = stg_employees(spark, root)
    store.publish({I.DIM_EMPLOYEES: {"df": marts.build_dim_employees(stg, DEFAULT_AS_OF)}})
    return store.read(I.DIM_EMPLOYEES)


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, 2025-01-01 to 2026-12-31."""
    return dim_date(spark)


def fact_attendance_build(spark: SparkSession, root: str) -> DataFrame:
    """Daily attendance per employee, day and department, published partitioned by month."""
    store = _new_store(spark, "fact-attendance")
    fact = fact_attendance(spark, root)
    month = I.month_label(cal.date_from_key(F.col("date_key")))
    store.publish({I.FACT_ATTENDANCE: {"df": fact.withColumn(I.MONTH, month), "part_col": I.MONTH}})
    return store.read(I.FACT_ATTENDANCE)


def attendance_from_raw(raw_employees: DataFrame, raw_punches: DataFrame) -> DataFrame:
    """Daily attendance built from raw employee and timesheet rows given as DataFrames."""
    stg_emp = staging.stage_employees(raw_employees)
    stg_ts = staging.stage_timesheets(raw_punches, raw_employees.select("client_employee_id"))
    return marts.build_fact_attendance(stg_ts, stg_emp.select("client_employee_id"))
