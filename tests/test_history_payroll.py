"""Employee history, closed months, the roster and the old refresh on a few made-up rows."""

import datetime as dt
from decimal import Decimal

from rows import employees, punch, punches
from shiftledger.plans.adjustments import closed_month_adjustments
from shiftledger.plans.history import employee_versions
from shiftledger.plans.marts import build_fact_attendance
from shiftledger.plans.reconcile import beside_fanout
from shiftledger.plans.roster import roster_absences
from shiftledger.plans.marts import eligible_punches
from shiftledger.plans.staging import stage_employees, stage_timesheets


def test_value_that_changes_back_gives_three_versions(spark):
    raw = employees(
        spark, {"job_code": "A"}, {"job_code": "B", "loaded_at": "2025-03-01"},
        {"job_code": "B", "first_name": "Ann", "loaded_at": "2025-03-05"},  # no tracked value differs
        {"job_code": "C", "loaded_at": "2025-03-07", "dob": "1990-02-31"},  # cannot be typed
        {"job_code": "A", "loaded_at": "2025-04-01", "source_file": "b"},
        {"job_code": "D", "loaded_at": "2025-04-01", "source_file": "a"},  # same load, lesser file
        {"client_employee_id": "2", "job_code": None})
    got = sorted((r.client_employee_id, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current, r.job_code)
                 for r in employee_versions(raw).collect())
    assert got == [("000001", 2, 3, False, "A"), ("000001", 3, 4, False, "B"), ("000001", 4, None, True, "A"),
                   ("2", 2, None, True, None)]
    current = employee_versions(raw).where("is_current").select("client_employee_id", "job_code", "department_name")
    assert sorted(current.collect()) == sorted(stage_employees(raw).select(*current.columns).collect())


def test_month_closes_on_the_sixth(spark):
    raw = punches(
        spark, {}, {"hours_worked": "6.00", "loaded_at": "2025-04-06"},  # corrected when the month was closed
        punch("2025-03-10", loaded_at="2025-04-05 23:59:59"), punch("2025-03-11", loaded_at="2025-04-06 00:00:00"),
        punch("2025-05-01", hours_worked=None), punch("2025-05-01", hours_worked=None, pay_code="X", loaded_at="2025-07-01"))
    got = [tuple(r) for r in closed_month_adjustments(raw, employees(spark, {})).collect()]
    assert got == [("000001", dt.date(2025, 3, 1), 2, 3, Decimal(16), Decimal(22), Decimal(6))]


def test_days_of_the_roster(spark):
    def shift(employee, day, hours=8):
        start = dt.datetime(2025, 3, day, 20)
        return employee, start.date(), start, None if hours is None else start + dt.timedelta(hours=hours)

    shifts = [shift("1", 1), shift("1", 1), shift("1", 1, 2), shift("1", 2, None), shift("1", 3), shift("1", 31), shift("2", 1),
              shift("unknown", 1)]
    roster = spark.createDataFrame(shifts, "client_employee_id string, shift_date date, "
                                           "scheduled_start timestamp_ntz, scheduled_end timestamp_ntz")
    raw = punches(spark, *(punch(d, client_employee_id=e, punch_in_datetime="broken") for e, d in [
        ("1", "2025-03-03"), ("1", "2025-03-03"), ("1", "2025-03-04"), ("3", "2025-02-28"), ("3", "2025-02-30"), ("3", "2025-2-1")]))
    known = employees(spark, *({"client_employee_id": e} for e in ("1", "2", "3", "3")))
    got = {(r[0], r[1].month): tuple(r[2:]) for r in roster_absences(roster, raw, known).collect()}
    assert got == {("1", 3): (4, 1, 3, 1, 18.0), ("2", 3): (1, 0, 1, 0, 8.0), ("3", 2): (0, 0, 0, 1, 0.0)}


def test_old_refresh_multiplied_and_doubled(spark):
    people = employees(spark, {})
    first = [{"department_name": "A"}, punch(start="17:00:00", end="18:00:00", department_name="", hours_worked="1.00")]
    later = [punch(start="19:00:00", end="20:00:00", department_name="A", hours_worked="1.00", loaded_at="2025-08-01")]
    dim = stage_employees(people)
    earlier = build_fact_attendance(stage_timesheets(punches(spark, *first), people), dim)
    now = eligible_punches(stage_timesheets(punches(spark, *first, *later), people), dim)
    got = {r.department_name: r for r in beside_fanout(earlier, now).collect()}
    # Department A was replaced; the row without a department stayed beside its new copy.
    assert (got["A"].old_rows, got["A"].old_punches, got["A"].total_punches) == (1, 2, 2)
    assert (got[None].old_rows, got[None].old_punches, got[None].total_punches) == (2, 3, 1)
    assert (got[None].old_hours_worked, got[None].total_hours_worked) == (3, 1)
