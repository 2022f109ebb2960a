"""Batch lookup requests answered against the dimension and staged punches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import models as M
from shiftledger.plans import lookups as L
from shiftledger.sources.tables import LOOKUP_REQUESTS, read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOOKUP_REQUESTS)


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each request's validity and the reasons an invalid one is refused."""
    return L.validate_requests(_requests(spark, root))


def list_employees_pages(spark: SparkSession, root: str) -> DataFrame:
    """The requested page of each employee search."""
    return L.list_employees_pages(_requests(spark, root), M.dim_employees(spark, root))


def list_employees_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total matches and page count of each employee search."""
    return L.list_employees_totals(_requests(spark, root), M.dim_employees(spark, root))


def get_employee_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Single-employee lookups by exact id."""
    return L.get_employee_lookups(_requests(spark, root), M.dim_employees(spark, root))


def list_timesheets_pages(spark: SparkSession, root: str) -> DataFrame:
    """The requested newest-first page of each timesheet search."""
    return L.list_timesheets_pages(_requests(spark, root), M.materialized(M.stg_timesheets(spark, root)))


def list_timesheets_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total matching punches of each timesheet search."""
    return L.list_timesheets_totals(_requests(spark, root), M.materialized(M.stg_timesheets(spark, root)))


def employee_timesheet_pages(spark: SparkSession, root: str) -> DataFrame:
    """One employee's punches per request, telling unknown from empty."""
    return L.employee_timesheet_pages(_requests(spark, root), M.materialized(M.stg_timesheets(spark, root)))


def timesheet_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per-request timesheet summaries over optional date ranges."""
    return L.timesheet_summaries(_requests(spark, root), M.stg_timesheets(spark, root))


def employee_presence(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requested employee exists and has punches."""
    return L.employee_presence(_requests(spark, root), M.dim_employees(spark, root),
                               M.stg_timesheets(spark, root))
