"""What daily runs leave behind, on a few made-up rows and files."""

import datetime as dt
import os

import pytest
from rows import employees, punch, punches
from shiftledger.plans import incremental as I
from shiftledger.schemas import TABLES
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore

AS_OF = "2026-12-31"
EMPLOYEE = "client_employee_id|job_start_date|dob|hire_date|recent_hire_date|first_name|active_status\n"
PUNCH = "client_employee_id|hours_worked|punch_apply_date|punch_in_datetime|punch_out_datetime\n"


@pytest.fixture()
def store(spark):
    made = TableStore(spark, new_run_dir(spark, "test-daily"))
    made.reset(TABLES)
    return made


def land(root, name, body, minute):
    """Write a made-up inbox file that landed at this minute."""
    path = root / "incoming" / name
    path.parent.mkdir(exist_ok=True)
    path.write_text(body, encoding="utf-8")
    at = dt.datetime(2026, 1, 1, 8, minute, tzinfo=dt.UTC).timestamp()
    os.utime(path, (at, at))


def person(employee, first="Ann", dob="1990-01-01"):
    return f"{employee}|2025-01-01|{dob}|2025-01-01|2025-01-01|{first}|1\n"


def worked(employee, day, hours="8.00"):
    return f"{employee}|{hours}|2025-03-0{day}|2025-03-0{day} 08:00:00|2025-03-0{day} 16:00:00\n"


def test_punches_wait_for_their_employee(spark, store):
    first, second = employees(spark, {}), employees(spark, {"client_employee_id": "2", "loaded_at": "2025-05-01"})
    early = punches(spark, {}, punch("2025-03-05", client_employee_id="2"), punch("2025-03-05", client_employee_id="3"),
                    punch("2025-03-06", client_employee_id="2", hours_worked="9999.99"))
    I.refresh_stg_timesheets(store, early, first)
    assert store.read(I.STG_TIMESHEETS).count() == 1 and store.read(I.WAITING_PUNCHES).count() == 3
    assert I.refresh_stg_timesheets(store, early, first) == []
    # The old punches aren't given again: those of employee 2 come from the waiting list.
    late = punches(spark, punch("2025-03-07", client_employee_id="2", loaded_at="2025-05-01"))
    I.refresh_stg_timesheets(store, late, first.unionByName(second))
    staged = [(r.client_employee_id, r.punch_apply_date.day) for r in store.read(I.STG_TIMESHEETS).collect()]
    assert sorted(staged) == [("000001", 3), ("2", 5), ("2", 7)]
    assert [r.client_employee_id for r in store.read(I.WAITING_PUNCHES).collect()] == ["3"]
    assert [r.client_employee_id for r in store.read(I.STG_TIMESHEETS_REJECTS).collect()] == ["2"]


def test_refused_punch_of_a_new_employee_counts_once(spark, store):
    people, rows = employees(spark, {}), punches(spark, {}, punch("2025-03-05", hours_worked="9999.99"))
    other = employees(spark, {"client_employee_id": "9"})
    I.refresh_models(store, other, punches(spark, {"client_employee_id": "9"}), AS_OF)
    for _ in range(2):  # a repeated micro-batch adds nothing
        I.refresh_models(store, people.union(other), rows, AS_OF, new=I.NewRows(people, rows))
    assert store.read(I.STG_TIMESHEETS_REJECTS).count() == 1 and store.read(I.FACT_ATTENDANCE).count() == 2
