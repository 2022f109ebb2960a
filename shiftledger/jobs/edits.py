"""Batch employee edits against the employee dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import models as M
from shiftledger.plans import edits as E
from shiftledger.plans import incremental as I
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import EMPLOYEE_EDITS, read_table

EDIT_STATUSES = "ops.employee_edit_statuses"


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EMPLOYEE_EDITS)


def validate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change with the field rules it breaks."""
    return E.validate_changes(_edits(spark, root))


def edit_statuses(spark: SparkSession, root: str) -> DataFrame:
    """applied, duplicate, not_found or invalid per change."""
    return E.edit_statuses(_edits(spark, root), M.materialized(M.dim_employees(spark, root)))


def create_employees(spark: SparkSession, root: str) -> DataFrame:
    """New dimension rows from applied creates."""
    edits, dim = _edits(spark, root), M.materialized(M.dim_employees(spark, root))
    return E.create_employees(edits, E.edit_statuses(edits, dim))


def patch_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees after applied patches."""
    edits, dim = _edits(spark, root), M.materialized(M.dim_employees(spark, root))
    rows = E.patch_employees(edits, E.edit_statuses(edits, dim), dim)
    return rows.select("client_employee_id", "fullname", "work_email", "job_title", "department_name",
                       "hire_date", "recent_hire_date", "term_date", "tenure", "is_active", "is_rehired",
                       "is_early_attrition", "loaded_at", "source_file")


def soft_delete_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees after applied soft deletes."""
    edits, dim = _edits(spark, root), M.materialized(M.dim_employees(spark, root))
    rows = E.soft_delete_employees(edits, E.edit_statuses(edits, dim), dim)
    return rows.select("client_employee_id", "term_date", "tenure", "is_active", "is_early_attrition",
                       "loaded_at", "source_file")


def publish_edits(store: TableStore, edits: DataFrame) -> None:
    """Publish the dimension after a batch of changes and the status of each change, in one commit.

    The dimension's cursor stays, so a later file with an edited employee replaces the edited row.
    """
    new_dim, statuses = E.apply_edits(store.read(I.DIM_EMPLOYEES), edits)
    store.publish({I.DIM_EMPLOYEES: {"df": new_dim}, EDIT_STATUSES: {"df": statuses, "append": True}})


def apply_employee_edits(spark: SparkSession, root: str) -> DataFrame:
    """The published dimension after the whole batch of changes."""
    store = TableStore(spark, new_run_dir(spark, "employee-edits"))
    store.publish({I.DIM_EMPLOYEES: {"df": M.dim_employees(spark, root)}})
    publish_edits(store, _edits(spark, root))
    return store.read(I.DIM_EMPLOYEES).select("client_employee_id", "fullname", "work_email", "department_name", "hire_date",
                          "recent_hire_date", "term_date", "tenure", "is_active", "is_rehired",
                          "is_early_attrition", "loaded_at", "source_file")
