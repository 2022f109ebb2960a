"""The history of employees: which organisation, job, manager and status held when.

A version opens with the first extract that shows an employee, or with one in
which a tracked value differs from the extract before it.  It holds until the
next version opens, so versions neither overlap nor leave gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.plans.staging import EMPLOYEE_KEY, stage_employees

TRACKED = ["organization_name", "department_name", "job_code", "manager_employee_id", "active_status", "term_date"]


def employee_versions(raw_employees: DataFrame) -> DataFrame:
    """One row per employee and version: valid_from, valid_to (NULL while it holds) and the tracked values.

    Of several rows of an employee with one load time, the row that staging prefers counts.
    Rows meet by employee once; every window works on that partitioning.
    """
    loads = stage_employees(raw_employees, [*EMPLOYEE_KEY, "loaded_at"])
    in_order = Window.partitionBy(*EMPLOYEE_KEY).orderBy("loaded_at")
    values = F.struct(*TRACKED)
    # Before an employee's first row there is no struct, which equals none.
    opened = loads.select(*EMPLOYEE_KEY, F.col("loaded_at"), *TRACKED,
                          (~F.lag(values).over(in_order).eqNullSafe(values)).alias("_opens")).where("_opens")
    valid_to = F.lead("loaded_at").over(in_order)
    return opened.select(*EMPLOYEE_KEY, F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"), *TRACKED)
