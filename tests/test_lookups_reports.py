"""Lookups and reports against plain Python computations over the same rows."""

import datetime as dt
import re

import pytest

from shiftledger.jobs import lookups, models, reports
from shiftledger.plans import lookups as L
from shiftledger.sources.tables import LOOKUP_REQUESTS, read_table


def like_contains(term, value):
    if value is None:
        return False
    out, i = "", 0
    while i < len(term):
        ch = term[i]
        if ch == "\\" and i + 1 < len(term):
            out += re.escape(term[i + 1])
            i += 2
            continue
        out += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
        i += 1
    return re.search(out, value, re.IGNORECASE | re.DOTALL) is not None


@pytest.mark.parametrize("dataset", ["odd_root", "small_root"])
def test_list_timesheets_brute_force(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    stg = [r.asDict() for r in models.stg_timesheets_build(spark, root).collect()]
    reqs = [r.asDict() for r in L.valid_requests(read_table(spark, root, LOOKUP_REQUESTS),
                                                 "list_timesheets").collect()]
    want, totals = set(), {}
    for q in reqs:
        emp = q["employee_id"] or None
        hits = [p for p in stg
                if (emp is None or p["client_employee_id"] == emp)
                and (q["start_date"] is None or p["punch_apply_date"] >= q["start_date"])
                and (q["end_date"] is None or p["punch_apply_date"] <= q["end_date"])
                and (q["department"] is None or like_contains(q["department"], p["department_name"]))]
        totals[q["request_id"]] = len(hits)
        hits.sort(key=lambda p: p["client_employee_id"])
        hits.sort(key=lambda p: (p["punch_apply_date"], p["punch_in_datetime"]), reverse=True)
        lo, hi = (q["_page"] - 1) * q["_size"], q["_page"] * q["_size"]
        for pos, p in enumerate(hits[lo:hi], start=lo + 1):
            want.add((q["request_id"], pos, p["client_employee_id"], p["punch_in_datetime"]))
    got = {(r.request_id, r.position, r.client_employee_id, r.punch_in_datetime)
           for r in lookups.list_timesheets_pages(spark, root).collect()}
    assert got == want
    assert {r.request_id: r.total for r in lookups.list_timesheets_totals(spark, root).collect()} == totals


def test_list_employees_totals_brute_force(spark, odd_root):
    dim = [r.asDict() for r in models.dim_employees_build(spark, odd_root).collect()]
    reqs = [r.asDict() for r in L.valid_requests(read_table(spark, odd_root, LOOKUP_REQUESTS),
                                                 "list_employees").collect()]
    want = {}
    for q in reqs:
        dept, search = q["department"] or None, q["search"] or None
        n = sum(1 for e in dim
                if (dept is None or like_contains(dept, e["department_name"]))
                and (q["is_active"] is None or e["is_active"] == q["is_active"])
                and (search is None or any(like_contains(search, e[c]) for c in
                                           ("fullname", "work_email", "client_employee_id", "job_title"))))
        want[q["request_id"]] = n
    got = {r.request_id: r.total for r in lookups.list_employees_totals(spark, odd_root).collect()}
    assert got == want


def test_short_rest_and_streaks_brute_force(spark, small_root):
    stg = sorted((r.client_employee_id, r.punch_in_datetime, r.punch_apply_date, r.punch_out_datetime)
                 for r in models.stg_timesheets_build(spark, small_root).collect())
    want = set()
    for prev, cur in zip(stg, stg[1:]):
        if prev[0] == cur[0] and (cur[1] - prev[3]) < dt.timedelta(hours=8):
            want.add((cur[0], cur[2], cur[1], prev[3]))
    got = {(r.client_employee_id, r.punch_apply_date, r.punch_in_datetime, r.previous_punch_out)
           for r in reports.short_rest_violations(spark, small_root).collect()}
    assert got == want
    days = {}
    for emp, _, d, _ in stg:
        days.setdefault(emp, set()).add(d)
    streaks = {}
    for emp, ds in days.items():
        best, run_start, prev = None, None, None
        for d in sorted(ds):
            run_start = d if prev is None or d != prev + dt.timedelta(days=1) else run_start
            length = (d - run_start).days + 1
            if best is None or length > best[0]:
                best = (length, run_start, d)
            prev = d
        streaks[emp] = best + (len(ds),)
    got = {r.client_employee_id: (r.streak_days, r.streak_start, r.streak_end, r.worked_days)
           for r in reports.longest_workday_streaks(spark, small_root).collect()}
    assert got == streaks


def test_sample_is_repeatable(spark, small_root):
    a = {tuple(r) for r in reports.punch_audit_sample(spark, small_root).collect()}
    b = {tuple(r) for r in reports.punch_audit_sample(spark, small_root).collect()}
    assert a == b
