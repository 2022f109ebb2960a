"""Incremental refresh of the staging and mart tables in a :class:`TableStore`.

Rows that cannot be typed go to a rejects table in the same commit as the staged
rows.  Each model keeps in its commit record how far it has read its input, and
reads only what is newer, so every refresh is idempotent: rerunning after a
failure at any stage picks up exactly what the failed run did not publish.

* Staged employees: new raw rows are typed and deduplicated and replace rows by
  employee id.
* Staged punches: new raw rows replace rows by punch key.  Punches of employees
  who have not been seen yet go to a waiting list; when such an employee appears,
  their punches come from that list, so old raw punches are never read again.
  Only the touched apply months are rewritten.
* Employee dimension: staged employees newer than the dimension's own cursor
  (which batch edits never move) replace rows by id; tenure of every open
  employment is recomputed to the new as-of date.
* Attendance fact: every employee-day touched by a staged punch newer than the
  fact's punch cursor, or belonging to an employee staged after its employee
  cursor, is recomputed from all its punches and replaces all of that day's
  old rows.  Only the touched months are rewritten.

A stream names its new raw rows itself (:class:`NewRows`) instead of relying on
load times, since its files may tie or arrive out of order.  Then the later of
two copies of a row stays, whichever arrives first, and repeating a batch
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.session import checkpointed, materialized, materialized_within
from shiftledger.functions import calendar as cal
from shiftledger.functions import cleanse
from shiftledger.operators.merge import (anti_join_few, anti_join_keys, ntz_literal, rows_after_cursor, semi_join_few,
                                         upsert_by_key, without_outdated)
from shiftledger import schemas as S
from shiftledger.plans import marts, staging
from shiftledger.sources.store import TableStore

STG_EMPLOYEES = "silver.stg_employees"
STG_TIMESHEETS = "silver.stg_timesheets"
STG_EMPLOYEES_REJECTS = "silver.stg_employees_rejects"
STG_TIMESHEETS_REJECTS = "silver.stg_timesheets_rejects"
WAITING_PUNCHES = "silver.waiting_punches"
DIM_EMPLOYEES = "gold.dim_employees"
DIM_DATE = "gold.dim_date"
FACT_ATTENDANCE = "gold.fact_attendance"

MONTH = "_month"


class NewRows(NamedTuple):
    """Raw rows that have just been added to the raw tables."""

    employees: DataFrame
    punches: DataFrame


def month_label(date_col) -> object:
    return F.date_format(date_col, "yyyy-MM")


def _max_loaded_at(df: DataFrame):
    return df.agg(F.max("loaded_at")).first()[0]


def _iso(value) -> str | None:
    return value.isoformat() if value is not None else None


def _from_iso(value: str | None):
    return dt.datetime.fromisoformat(value) if value else None


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    return checkpointed(df)


def _read_until(store: TableStore, name: str, newest, key: str = "loaded_at") -> dict:
    """The cursor of ``name`` moved on to ``newest``, never back."""
    cursor = store.cursor(name)
    return {**cursor, key: max(filter(None, (cursor.get(key), _iso(newest))), default=None)}


# ---------------------------------------------------------------- staging

def _not_kept_yet(store: TableStore, name: str, found: DataFrame) -> DataFrame:
    """Rows that ``name`` doesn't have from an earlier run over the same source files."""
    if not store.exists(name):
        return found
    known = store.read(name).join(found.select("source_file").distinct(), "source_file", "left_semi")
    return found.exceptAll(known.select(*found.columns))


def _added_rejects(store: TableStore, name: str, found: DataFrame, repeatable: bool) -> dict[str, dict]:
    """The change that adds rejected rows to their table; ``repeatable`` if this run may be a repeated one."""
    return {name: {"df": _not_kept_yet(store, name, found) if repeatable else found, "append": True}}


def refresh_stg_employees(store: TableStore, raw_employees: DataFrame, new: NewRows | None = None) -> bool:
    """Upsert staged employees from ``new`` or the raw rows that were not read yet; True if changed."""
    store.ensure(STG_EMPLOYEES, S.STG_EMPLOYEES)
    target = store.read(STG_EMPLOYEES)
    read_until = _from_iso(store.cursor(STG_EMPLOYEES).get("loaded_at"))
    delta_raw = new.employees if new else rows_after_cursor(raw_employees, read_until)
    newest = _max_loaded_at(delta_raw)
    if newest is None:
        return False
    delta = staging.stage_employees(delta_raw)
    if new:
        delta = _checkpointed(without_outdated(delta, target, staging.EMPLOYEE_KEY))
    store.publish({STG_EMPLOYEES: {"df": upsert_by_key(target, delta, staging.EMPLOYEE_KEY),
                                   "cursor": _read_until(store, STG_EMPLOYEES, newest)},
                   **_added_rejects(store, STG_EMPLOYEES_REJECTS, staging.employee_rejects(delta_raw), bool(new))})
    return True


def _waiting_change(store: TableStore, unknown: DataFrame, arrived: DataFrame | None,
                    repeatable: bool) -> tuple[DataFrame | None, dict[str, dict]]:
    """Take the punches of ``arrived`` employees off the waiting list and put ``unknown`` ones on it.

    The list has a part for each refresh that added to it; only parts that lose punches are rewritten.
    Returns the punches taken off and the change of the list.
    """
    if repeatable:
        unknown = _not_kept_yet(store, WAITING_PUNCHES, unknown)
    rows = unknown.withColumn("since", F.lit(uuid.uuid4().hex))
    taken, left = None, []
    if arrived is not None and store.parts(WAITING_PUNCHES):
        taken = materialized(store.read(WAITING_PUNCHES).join(arrived, "client_employee_id", "left_semi"))
        left = [r[0] for r in taken.select("since").distinct().collect()]
        if left:
            kept = store.read(WAITING_PUNCHES, parts=left).join(arrived, "client_employee_id", "left_anti")
            rows = rows.unionByName(kept)
    change = {"df": rows.select(*S.WAITING_PUNCHES.fieldNames(), F.col("since").alias("_since")),
              "part_col": "_since", "replace": left}
    return taken.drop("since") if left else None, {WAITING_PUNCHES: change}


def first_staged_punches(store: TableStore, settled: DataFrame) -> tuple[dict, DataFrame]:
    """Write settled punches straight into the months of a staged table that has none yet.

    Returns the change that publishes them, and the rejected rows, which are written apart in the same pass.
    """
    part = F.when(F.col("_reject").isNull(), month_label(F.col("punch_apply_date"))).otherwise(F.lit("rejected"))
    months = store.write_parts(STG_TIMESHEETS, settled.withColumn(MONTH, part), MONTH)
    rejected = months.pop("rejected", None)
    rows = (store.spark.read.schema(settled.schema).parquet(rejected) if rejected
            else store.spark.createDataFrame([], settled.schema))
    return {"df": staging.staged_from_settled(settled), "written": months}, staging.rejects_from_settled(rows)


def refresh_stg_timesheets(store: TableStore, raw_punches: DataFrame, raw_employees: DataFrame,
                           new: NewRows | None = None) -> list[str]:
    """Upsert staged punches; return the apply months rewritten."""
    store.ensure(STG_TIMESHEETS, S.STG_TIMESHEETS)
    store.ensure(WAITING_PUNCHES, S.WAITING_PUNCHES)
    cursor = store.cursor(STG_TIMESHEETS)
    fresh = new.punches if new else rows_after_cursor(raw_punches, _from_iso(cursor.get("loaded_at")))
    sent = new.employees if new else rows_after_cursor(raw_employees, _from_iso(cursor.get("employees")))
    newest, newest_employee = _max_loaded_at(fresh), _max_loaded_at(sent)
    if newest is None and newest_employee is None:
        return []
    read_until = {**_read_until(store, STG_TIMESHEETS, newest),
                  "employees": _read_until(store, STG_TIMESHEETS, newest_employee, "employees")["employees"]}
    ids = raw_employees.select("client_employee_id").dropDuplicates()
    unknown = fresh.where("client_employee_id IS NOT NULL").join(ids, "client_employee_id", "left_anti")
    arrived = sent.select("client_employee_id").dropDuplicates() if newest_employee else None
    waited, waiting = _waiting_change(store, unknown, arrived, bool(new))
    delta_raw = fresh.unionByName(waited) if waited is not None else fresh
    settled = staging.settled_punches(delta_raw, ids)
    if not store.parts(STG_TIMESHEETS):
        staged, rejects = first_staged_punches(store, settled)
        store.publish({STG_TIMESHEETS: {**staged, "cursor": read_until}, **waiting,
                       **_added_rejects(store, STG_TIMESHEETS_REJECTS, rejects, bool(new))})
        return store.parts(STG_TIMESHEETS)
    with materialized_within(settled) as settled:
        delta = staging.staged_from_settled(settled).withColumn(MONTH, month_label(F.col("punch_apply_date")))
        beside = {**waiting, **_added_rejects(store, STG_TIMESHEETS_REJECTS, staging.rejects_from_settled(settled), bool(new))}
        months = sorted(r[0] for r in delta.select(MONTH).distinct().collect())
        if not months:
            store.publish({STG_TIMESHEETS: {"df": None, "cursor": read_until}, **beside})
            return []
        old = store.read(STG_TIMESHEETS, parts=months).withColumn(MONTH, month_label(F.col("punch_apply_date")))
        if new:
            delta = materialized(without_outdated(delta, old, staging.PUNCH_KEY))
        merged = anti_join_few(old, delta, staging.PUNCH_KEY).unionByName(delta)
        store.publish({STG_TIMESHEETS: {"df": merged, "part_col": MONTH, "replace": months, "cursor": read_until}, **beside})
        return months


# ---------------------------------------------------------------- dimension

def refresh_dim_employees(store: TableStore, as_of, new: NewRows | None = None) -> None:
    """Bring the staged rows of ``new`` employees, or those newer than the cursor; recompute open tenure."""
    store.ensure(STG_EMPLOYEES, S.STG_EMPLOYEES)
    store.ensure(DIM_EMPLOYEES, S.DIM_EMPLOYEES)
    stg = store.read(STG_EMPLOYEES)
    cursor = _from_iso(store.cursor(DIM_EMPLOYEES).get("loaded_at"))
    changed = (stg.join(new.employees.select("client_employee_id"), "client_employee_id", "left_semi") if new
               else rows_after_cursor(stg, cursor))
    incoming = marts.build_dim_employees(changed, as_of)
    merged = upsert_by_key(store.read(DIM_EMPLOYEES), incoming, ["client_employee_id"])
    merged = marts.refresh_open_tenure(merged, as_of)
    store.publish({DIM_EMPLOYEES: {"df": merged, "cursor": {"loaded_at": store.cursor(STG_EMPLOYEES).get("loaded_at")}}})


def ensure_dim_date(store: TableStore, start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> None:
    """Insert calendar days that are missing; existing days stay as they are."""
    days = marts.build_dim_date(store.spark, start, end)
    if store.exists(DIM_DATE):
        old = store.read(DIM_DATE)
        missing = anti_join_keys(days, old, ["date_key"])
        if missing.isEmpty():
            return
        store.publish({DIM_DATE: {"df": missing, "append": True}})
    else:
        store.publish({DIM_DATE: {"df": days}})


# ---------------------------------------------------------------- fact

def _fact_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_label(cal.date_from_key(F.col("date_key"))))


def refresh_fact_attendance(store: TableStore, start=cal.CALENDAR_START, end=cal.CALENDAR_END,
                            new: NewRows | None = None) -> list[str]:
    """Recompute touched employee-days from all their punches; return months rewritten."""
    for name, schema in ((STG_EMPLOYEES, S.STG_EMPLOYEES), (STG_TIMESHEETS, S.STG_TIMESHEETS),
                         (DIM_EMPLOYEES, S.DIM_EMPLOYEES)):
        store.ensure(name, schema)
    stg_emp = store.read(STG_EMPLOYEES)
    dim_ids = store.read(DIM_EMPLOYEES).select("client_employee_id")
    cursor = store.cursor(FACT_ATTENDANCE)
    new_cursor = {"punches": store.cursor(STG_TIMESHEETS).get("loaded_at"),
                  "employees": store.cursor(STG_EMPLOYEES).get("loaded_at"), "calendar": [str(start), str(end)]}
    if not store.exists(FACT_ATTENDANCE):
        fact = marts.build_fact_attendance(store.read(STG_TIMESHEETS), dim_ids, start, end)
        store.publish({FACT_ATTENDANCE: {"df": _fact_month(fact), "part_col": MONTH, "cursor": new_cursor}})
        return store.parts(FACT_ATTENDANCE)

    stg = store.read(STG_TIMESHEETS)
    punch_cursor, employee_cursor = _from_iso(cursor.get("punches")), _from_iso(cursor.get("employees"))
    recent = (new.punches.select("client_employee_id", cleanse.parse_iso_date("punch_apply_date").alias("punch_apply_date"))
              if new else rows_after_cursor(stg, punch_cursor))
    new_punch_days = marts.eligible_punches(recent, dim_ids, start, end)
    key = ["client_employee_id", "date_key"]
    days = new_punch_days.select(*key)
    # An employee who is sent again has fact rows already, or no earlier punch that counts.
    sent = new.employees if new else rows_after_cursor(stg_emp, employee_cursor)
    entered = _checkpointed(sent.select("client_employee_id").join(
        store.read(FACT_ATTENDANCE).select("client_employee_id"), "client_employee_id", "left_anti"))
    if not entered.isEmpty():
        days = days.unionByName(marts.eligible_punches(
            stg.join(entered, "client_employee_id", "left_semi"), dim_ids, start, end).select(*key))
    known = cursor.get("calendar") or [str(start), str(end)]
    if known != [str(start), str(end)]:
        # Punches on days that the calendar has gained were left out until now.
        inside = F.col("date_key").between(*[cal.date_key(F.lit(d).cast("date")) for d in known])
        days = days.unionByName(marts.eligible_punches(stg, dim_ids, start, end).where(~inside).select(*key))
    touched = _checkpointed(_fact_month(days.dropDuplicates()))
    months = sorted(r[0] for r in touched.select(MONTH).distinct().collect())
    if not months:
        store.publish({FACT_ATTENDANCE: {"df": None, "cursor": new_cursor}})
        return []
    touched_keys = touched.select(*key)
    punches = marts.eligible_punches(store.read(STG_TIMESHEETS, parts=months), dim_ids, start, end)
    recomputed = marts.aggregate_attendance(semi_join_few(punches, touched_keys, key))
    kept = anti_join_few(store.read(FACT_ATTENDANCE, parts=months), touched_keys, key)
    store.publish({FACT_ATTENDANCE: {"df": _fact_month(kept.unionByName(recomputed)), "part_col": MONTH,
                                     "replace": months, "cursor": new_cursor}})
    return months


def refresh_models(store: TableStore, raw_employees: DataFrame, raw_punches: DataFrame, as_of,
                   start=cal.CALENDAR_START, end=cal.CALENDAR_END, new: NewRows | None = None) -> None:
    """Refresh every model in dependency order (first run builds them)."""
    refresh_stg_employees(store, raw_employees, new)
    refresh_stg_timesheets(store, raw_punches, raw_employees, new)
    refresh_dim_employees(store, as_of, new)
    ensure_dim_date(store, start, end)
    refresh_fact_attendance(store, start, end, new)
