"""Data-quality checks over freshly built models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import models as M
from shiftledger.plans import marts
from shiftledger.plans import quality as Q


def quality_checks_staging(spark: SparkSession, root: str) -> DataFrame:
    """The six staging tests, graded."""
    return Q.staging_checks(M.stg_timesheets(spark, root), M.stg_employees(spark, root))


def quality_checks_dim_employees(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen employee-dimension tests, graded."""
    return Q.dim_employees_checks(M.dim_employees(spark, root))


def quality_checks_fact_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty-two attendance-fact tests, graded."""
    dim = M.materialized(M.dim_employees(spark, root))
    fact = M.materialized(marts.build_fact_attendance(M.stg_timesheets(spark, root), dim.select("client_employee_id")))
    return Q.fact_attendance_checks(fact, dim, M.dim_date(spark))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 46 tests over staging, dimension and fact, graded."""
    stg_ts = M.materialized(M.stg_timesheets(spark, root))
    stg_emp = M.materialized(M.stg_employees(spark, root))
    dim = M.materialized(marts.build_dim_employees(stg_emp, M.DEFAULT_AS_OF))
    fact = M.materialized(marts.build_fact_attendance(stg_ts, dim.select("client_employee_id")))
    return Q.quality_report(stg_ts, stg_emp, dim, fact, M.dim_date(spark))
