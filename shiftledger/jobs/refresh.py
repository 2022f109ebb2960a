"""Incremental refresh jobs: build from an older cut of the feeds, then refresh.

Each job builds its models from the rows loaded before a cut-off time, then
refreshes them once from the whole feeds, publishing every step to a fresh
warehouse folder under the shared checkpoint folder.  The result is the table
after the refresh, which equals a full build over the whole feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import models as M
from shiftledger.plans import incremental as I
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore

# Cut-offs of the initial builds and the as-of dates of the two dimension runs.
STAGING_CUTOFF = "2026-01-01 00:00:00"
FACT_CUTOFF = "2026-07-01 00:00:00"
FIRST_AS_OF = "2025-12-31"
SECOND_AS_OF = "2026-12-31"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, purpose))


def stg_employees_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Staged employees built from the 2025 rows, then refreshed with the whole feed."""
    store = _store(spark, "stg-employees-refresh")
    I.refresh_stg_employees(store, M.employee_feed(spark, root, loaded_before=STAGING_CUTOFF))
    I.refresh_stg_employees(store, M.employee_feed(spark, root))
    return store.read(I.STG_EMPLOYEES)


def stg_timesheets_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Staged punches built from the 2025 rows, then refreshed with the whole feeds."""
    store = _store(spark, "stg-timesheets-refresh")
    I.refresh_stg_timesheets(store, M.punch_feed(spark, root, loaded_before=STAGING_CUTOFF),
                             M.employee_feed(spark, root, loaded_before=STAGING_CUTOFF))
    I.refresh_stg_timesheets(store, M.punch_feed(spark, root), M.employee_feed(spark, root))
    return store.read(I.STG_TIMESHEETS)


def dim_employees_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The dimension built from the 2025 rows (as of 2025-12-31), then refreshed as of 2026-12-31."""
    store = _store(spark, "dim-employees-refresh")
    I.refresh_stg_employees(store, M.employee_feed(spark, root, loaded_before=STAGING_CUTOFF))
    I.refresh_dim_employees(store, FIRST_AS_OF)
    I.refresh_stg_employees(store, M.employee_feed(spark, root))
    I.refresh_dim_employees(store, SECOND_AS_OF)
    return store.read(I.DIM_EMPLOYEES)


def fact_attendance_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Attendance built from rows loaded before July 2026, then refreshed with the whole feeds."""
    store = _store(spark, "fact-attendance-refresh")
    I.refresh_models(store, M.employee_feed(spark, root, loaded_before=FACT_CUTOFF),
                     M.punch_feed(spark, root, loaded_before=FACT_CUTOFF), FIRST_AS_OF)
    I.refresh_models(store, M.employee_feed(spark, root), M.punch_feed(spark, root), SECOND_AS_OF)
    return store.read(I.FACT_ATTENDANCE)
