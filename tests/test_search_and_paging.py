"""Searches and pages of many requests against a plain reading, and plans without all-pairs joins."""

import datetime as dt
import math
import random
import re

import pytest

from rows import employees, punch, punches
from shiftledger.plans import lookups as L
from shiftledger.plans.marts import build_dim_employees
from shiftledger.plans.staging import stage_employees, stage_timesheets
from shiftledger.session import materialized

REQUESTS = ("request_id long, request_kind string, employee_id string, department string, is_active boolean, "
            "search string, start_date date, end_date date, page int, page_size int")


def like(term):
    """What a term asks for: % any run, _ any character, a backslash takes the next one as it is."""
    parts = re.findall(r"(?s)\\.|.", term or "")
    pattern = "".join(".*" if p == "%" else "." if p == "_" else re.escape(p[-1].lower()) for p in parts)
    return re.compile(pattern, re.S)


def contains(value, term):
    return term in (None, "") or (value is not None and like(term).search(value.lower()) is not None)


def request(number, kind="list_employees", **fields):
    return tuple({"request_id": number, "request_kind": kind, **fields}.get(c.split()[0]) for c in REQUESTS.split(", "))


@pytest.fixture(scope="module")
def dim(spark):
    rng = random.Random(2)
    # Made-up people; some names and titles hold characters that are wildcards in a term.
    people = [{"client_employee_id": f"{i:05d}", "first_name": rng.choice(["Ann", "Bo_b", "Élise", "100%", "Zoë\\x", ""]),
               "last_name": rng.choice(["Lee", "Smith", "O'Neil"]), "job_title": rng.choice(["Nurse", "Head nurse", None]),
               "department_id": "7", "department_name": rng.choice(["7-Ward", "7-ER", "Lab 100%", None]),
               "active_status": rng.choice(["1", "0", ""])} for i in range(300)]
    return materialized(build_dim_employees(stage_employees(employees(spark, *people)), "2026-12-31"))


def test_searches(spark, dim):
    rng = random.Random(3)
    terms = [None, "", "nurse", "NURSE", "an", "e", "é", "%", "_", "___", "b\\_b", "100\\%", "a%e", "n_e", "\\\\x", "zzz", "0012",
             "%%%urs%", "_" * 40, "ann lee"]
    asked = [request(k, search=rng.choice(terms), department=rng.choice([None, None, "ward", "r", "%", "___", "100\\%", "none"]),
                     is_active=rng.choice([None, None, True, False]), page=rng.choice([1, 2, 7, 25, None]),
                     page_size=rng.choice([1, 10, 100, None])) for k in range(150)]
    rows = sorted(dim.collect(), key=lambda r: r.client_employee_id)
    pages, totals = {}, {}
    for r in asked:
        q = dict(zip((c.split()[0] for c in REQUESTS.split(", ")), r))
        found = [e for e in rows if contains(e.department_name, q["department"])
                 and q["is_active"] in (None, e.is_active)
                 and (q["search"] in (None, "") or any(
                     contains(v, q["search"]) for v in (e.fullname, e.work_email, e.client_employee_id, e.job_title)))]
        size, page = q["page_size"] or 50, q["page"] or 1
        totals[q["request_id"]] = (len(found), math.ceil(len(found) / size))
        for k, e in enumerate(found[(page - 1) * size:page * size], (page - 1) * size + 1):
            pages[q["request_id"], k] = e.client_employee_id
    req = spark.createDataFrame(asked, REQUESTS)
    answered = L.list_employees_pages(req, dim)
    counted = L.list_employees_totals(req, dim)
    assert {(r.request_id, r.position): r.client_employee_id for r in answered.collect()} == pages
    assert {r.request_id: (r.total, r.pages) for r in counted.collect()} == totals
    for df in (answered, counted):
        assert not re.search("NestedLoop|Cartesian", df._jdf.queryExecution().toString())


def crowd(spark, n):
    """Made-up employees, all alike but for the department."""
    return spark.range(n).selectExpr("lpad(id, 6, '0') AS client_employee_id", "'Ann Lee' AS fullname", "concat('Ward ', id % 50) AS department_name",
                                     "true AS is_active", "CAST(NULL AS STRING) AS work_email", "'Nurse' AS job_title")


def test_a_page_is_cut_from_a_small_range_of_employees(spark):
    req = spark.createDataFrame([request(1, page=30, page_size=100)], REQUESTS)
    dim = crowd(spark, 5000)
    search = L._EmployeeSearch(L._employee_asks(L.with_paging(req)), dim)
    assert search.people.groupBy("term", "_range").count().agg({"count": "max"}).first()[0] <= 1024
    page = [(r.position, r.client_employee_id) for r in L.list_employees_pages(req, dim).orderBy("position").collect()]
    assert page == [(k, f"{k - 1:06d}") for k in range(2901, 3001)]


def test_employees_are_matched_once_for_a_term_whatever_the_departments(spark):
    req = spark.createDataFrame([request(k, search="nurse", department=f"ward {k}") for k in range(50)], REQUESTS)
    dim = crowd(spark, 200)
    search = L._EmployeeSearch(L._employee_asks(L.with_paging(req)), dim)
    assert search.people.count() == 2 * 200
    assert {r.request_id: r.total for r in L.list_employees_totals(req, dim).collect()} == {
        k: 44 if 1 <= k <= 4 else 4 for k in range(50)}


def test_deep_pages_of_one_busy_day(spark):
    rng = random.Random(4)
    starts = sorted({rng.randrange(86_400) for _ in range(400)})
    rows = [punch(f"2025-03-0{1 + k % 2}", str(dt.timedelta(seconds=s)).zfill(8), client_employee_id=str(k % 3),
                  department_name=["Ward", "ER", ""][k % 3]) for k, s in enumerate(starts)]
    people = employees(spark, *({"client_employee_id": str(k)} for k in range(3)))
    staged = materialized(stage_timesheets(punches(spark, *rows), people))
    day = dt.date(2025, 3, 2)
    asked = [request(k, "list_timesheets", employee_id=e, department=d, end_date=end, page=page, page_size=size)
             for k, (e, d, end, page, size) in enumerate(
                 (e, d, end, page, size) for e in (None, "1") for d in (None, "ward", "%", "e_")
                 for end in (None, day - dt.timedelta(1)) for page, size in ((1, 7), (9, 10), (3, 100)))]
    want = {}
    newest = sorted(staged.collect(), key=lambda r: (r.punch_apply_date, r.punch_in_datetime), reverse=True)
    for r in asked:
        q = dict(zip((c.split()[0] for c in REQUESTS.split(", ")), r))
        found = [p for p in newest if q["employee_id"] in (None, p.client_employee_id) and p.punch_apply_date <= (q["end_date"] or day)
                 and (q["department"] is None or (p.department_name and contains(p.department_name, q["department"])))]
        first = (q["page"] - 1) * q["page_size"]
        want |= {(q["request_id"], k): p.punch_in_datetime for k, p in enumerate(found[first:first + q["page_size"]], first + 1)}
    answered = L.list_timesheets_pages(spark.createDataFrame(asked, REQUESTS), staged)
    assert {(r.request_id, r.position): r.punch_in_datetime for r in answered.collect()} == want
    assert not re.search("NestedLoop|Cartesian", answered._jdf.queryExecution().toString())
