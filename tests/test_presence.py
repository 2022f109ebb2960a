"""Overlapping punches, people at work by the hour, and the fate of raw rows, on a few made-up punches."""

import datetime as dt

from rows import employees, punch, punches
from shiftledger.plans.accounting import punch_row_accounting
from shiftledger.plans.presence import double_clocked_periods, hourly_staffing
from shiftledger.plans.staging import stage_employees, stage_timesheets


def _staged(spark, *rows):
    ids = {r.get("client_employee_id", "000001") for r in rows}
    return stage_timesheets(punches(spark, *rows), employees(spark, *({"client_employee_id": i} for i in ids)))


def test_time_clocked_more_than_once(spark):
    staged = _staged(
        spark,
        punch(start="08:00:00", end="16:00:00", department_name="B"), punch(start="09:00:00", end="10:00:00", department_name="A"),
        punch(start="10:00:00", end="11:00:00", department_name=None),  # touches the one before: still one period
        punch(start="10:30:00", end="10:45:00", department_name="A"), punch(start="15:30:00", end="17:00:00", department_name="C"),
        punch(start="17:00:00", end="18:00:00"), punch(start="12:00:00", end="11:00:00"),  # touches only; ends before it starts
        punch(client_employee_id="000000"), punch(client_employee_id="000000", start="09:00:00"))  # a badge that many share
    got = sorted((r.overlap_start.time(), r.overlap_end.time(), r.punches, r.departments, r.double_hours)
                 for r in double_clocked_periods(staged).collect())
    assert got == [(dt.time(9), dt.time(11), 4, ["A", "B"], 2.25), (dt.time(15, 30), dt.time(16), 2, ["B", "C"], 0.5)]


def test_people_at_work_by_the_hour(spark):
    staged = _staged(
        spark,
        punch(start="23:30:00", punch_out_datetime="2025-03-04 01:00:00"), punch(start="23:45:00", punch_out_datetime="2025-03-04 00:15:00"),
        punch(client_employee_id="2", start="23:00:00", end="23:30:00"),  # leaves as the other comes
        punch(client_employee_id="000000", start="23:00:00", end="23:15:00"),
        punch(client_employee_id="000000", start="23:00:01", end="23:15:00"),
        punch(client_employee_id="2", start="08:59:59.5", end="09:00:00", department_name=None))
    got = {(r.department_name, r.hour.day, r.hour.hour): (r.peak, round(r.staff_hours * 3600, 6)) for r in hourly_staffing(staged).collect()}
    assert got == {("Ward", 3, 23): (3, 3600 + 900 + 899), ("Ward", 4, 0): (1, 3600), (None, 3, 8): (1, 0.5)}


def test_presence_is_worked_out_in_the_given_number_of_tasks(spark):
    staged = _staged(spark, punch(), punch(start="09:00:00"))
    for report in (double_clocked_periods, hourly_staffing):
        made = report(staged, tasks=5)
        assert "5), REPARTITION_BY_NUM" in made._jdf.queryExecution().executedPlan().toString()
        assert made.exceptAll(report(staged)).isEmpty() and not made.isEmpty()


def test_every_raw_row_has_one_fate(spark):
    people = employees(spark, {}, {"client_employee_id": "2", "dob": "unknown"})
    raw = punches(
        spark, {}, {}, {"loaded_at": "2025-04-01", "source_file": "b"}, {"client_employee_id": None, "punch_in_datetime": ""},
        {"client_employee_id": "9"}, {"punch_out_datetime": ""}, {"punch_apply_date": "2025-02-30"}, {"punch_in_datetime": "soon"},
        {"client_employee_id": "2"}, {"client_employee_id": "2", "punch_apply_date": "2031-01-01"}, {"punch_apply_date": "2031-01-01"})
    got = {(r.source_file, r.fate): r.raw_rows for r in punch_row_accounting(raw, people, stage_employees(people)).collect()}
    first = {"superseded": 2, "unknown_employee": 2, "blank": 1, "rejected": 1, "unreadable": 1, "employee_rejected": 2, "outside_calendar": 1}
    assert got == {("b", "counted"): 1} | {("timesheet_1.csv", fate): n for fate, n in first.items()}
