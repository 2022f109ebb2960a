"""Bring every table in line with files whose raw rows are replaced.

Only what the old or the new rows touch is worked out again, from all its raw rows:
employees by id, and punches by employee and work date, since copies of a punch
share both.  An employee who appears or vanishes touches all days of theirs.  What
another file's copy had lost to the old content so comes back.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger import schemas as S
from shiftledger.functions import calendar as cal
from shiftledger.functions.cleanse import parse_iso_date
from shiftledger.operators.merge import anti_join_few, anti_join_keys, semi_join_few, semi_join_keys
from shiftledger.plans import incremental as I
from shiftledger.plans import marts, staging
from shiftledger.session import checkpointed, materialized
from shiftledger.sources.store import TableStore

ID = ["client_employee_id"]
RAW_DAY = ["client_employee_id", "punch_apply_date"]


class Replacement(NamedTuple):
    """A raw table whose rows of some source files (``files``) give way to ``sent`` rows."""

    old: DataFrame
    files: DataFrame
    sent: DataFrame

    def corrected(self) -> DataFrame:
        return self.old.join(self.files, "source_file", "left_anti").unionByName(self.sent)

    def touched(self, key: list[str]) -> DataFrame:
        """Keys of the old and the new rows of the files."""
        return self.old.join(self.files, "source_file", "left_semi").select(*key).unionByName(self.sent.select(*key)).dropDuplicates()


def _on_one_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Ids in one of two tables only."""
    both = a.select(*ID).dropDuplicates().unionByName(b.select(*ID).dropDuplicates())
    return both.groupBy(*ID).agg(F.count("*").alias("n")).where("n = 1").select(*ID)


def _part_months(days: DataFrame) -> list[str]:
    return sorted(r[0] for r in days.select(I.month_label(F.col("punch_apply_date"))).distinct().collect())


def model_changes(store: TableStore, employees: Replacement, punches: Replacement, as_of) -> dict[str, dict]:
    """The changes of all staging and mart tables, to be published with the raw rows in one commit.

    Employees of the files lose stored edits: their rows follow the files again.
    """
    ids = checkpointed(employees.touched(ID))
    raw_employees = materialized(semi_join_keys(employees.corrected(), ids, ID))
    staged_employees = materialized(staging.stage_employees(raw_employees))
    old_staged = store.read(I.STG_EMPLOYEES)
    turned = _on_one_side(semi_join_keys(employees.old, ids, ID), raw_employees).unionByName(
        _on_one_side(semi_join_keys(old_staged, ids, ID), staged_employees)).dropDuplicates()

    corrected = punches.corrected()
    raw_days = checkpointed(punches.touched(RAW_DAY).unionByName(
        corrected.join(turned, ID, "left_semi").select(*RAW_DAY)).dropDuplicates())
    raw_punches = materialized(semi_join_few(corrected, raw_days, RAW_DAY))
    known = employees.corrected().select(*ID).dropDuplicates()
    settled = materialized(staging.settled_punches(raw_punches, known))
    staged_punches = staging.staged_from_settled(settled)
    # The work date of a staged punch is written as it is typed, so the typed days cover all staged rows of the raw ones.
    days = checkpointed(raw_days.select(*ID, parse_iso_date("punch_apply_date").alias("punch_apply_date")).where("punch_apply_date IS NOT NULL"))
    months = _part_months(days)

    dim = marts.build_dim_employees(staged_employees, as_of)
    new_dim = materialized(anti_join_keys(store.read(I.DIM_EMPLOYEES), ids, ID).unionByName(dim))
    calendar = store.cursor(I.FACT_ATTENDANCE).get("calendar") or [cal.CALENDAR_START, cal.CALENDAR_END]
    fact = marts.build_fact_attendance(staged_punches, new_dim, *calendar)
    fact_days = days.withColumn("date_key", cal.date_key(F.col("punch_apply_date")))
    waiting = raw_punches.where("client_employee_id IS NOT NULL").join(known, ID, "left_anti").withColumn("since", F.lit(uuid.uuid4().hex))

    def others(name: str, keys: DataFrame, key: list[str], parts: list[str] | None = None) -> DataFrame:
        return (anti_join_keys if parts is None else anti_join_few)(store.read(name, parts=parts), keys, key)

    month = I.month_label(F.col("punch_apply_date"))
    fact_month = I.month_label(cal.date_from_key(F.col("date_key")))
    return {
        I.STG_EMPLOYEES: {"df": others(I.STG_EMPLOYEES, ids, ID).unionByName(staged_employees)},
        I.STG_EMPLOYEES_REJECTS: {"df": others(I.STG_EMPLOYEES_REJECTS, ids, ID).unionByName(staging.employee_rejects(raw_employees))},
        I.DIM_EMPLOYEES: {"df": new_dim},
        I.STG_TIMESHEETS: {"df": others(I.STG_TIMESHEETS, days, RAW_DAY, months).unionByName(staged_punches).withColumn(I.MONTH, month),
                           "part_col": I.MONTH, "replace": months},
        I.STG_TIMESHEETS_REJECTS: {"df": others(I.STG_TIMESHEETS_REJECTS, raw_days, RAW_DAY).unionByName(staging.rejects_from_settled(settled))},
        I.WAITING_PUNCHES: {"df": others(I.WAITING_PUNCHES, raw_days, RAW_DAY).unionByName(waiting.select(*S.WAITING_PUNCHES.fieldNames()))
                            .withColumn("_since", F.col("since")), "part_col": "_since"},
        I.FACT_ATTENDANCE: {"df": others(I.FACT_ATTENDANCE, fact_days, ["client_employee_id", "date_key"], months).unionByName(fact)
                            .withColumn(I.MONTH, fact_month), "part_col": I.MONTH, "replace": months},
    }
