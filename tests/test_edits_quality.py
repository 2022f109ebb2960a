"""Batch edits and quality grading on rows built here (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

from shiftledger.plans import edits as E
from shiftledger.schemas import DIM_EMPLOYEES

EDIT_DDL = ("change_id long, change_kind string, changed_at timestamp_ntz, client_employee_id string, "
            "set_fields array<string>, fullname string, work_email string, dob date, "
            "years_of_experience decimal(4,1), job_code string, job_title string, organization_name string, "
            "department_name string, manager_employee_id string, job_start_date date, hire_date date, "
            "recent_hire_date date, anniversary_date date, scheduled_weekly_hour int, term_date date, "
            "is_active boolean")
FIELDS = [f.strip().split(" ")[0] for f in EDIT_DDL.replace("(4,1)", "(4_1)").split(",")]


def edit(change_id, kind, emp, set_fields=None, at=dt.datetime(2026, 11, 5, 9), **values):
    row = {f: None for f in FIELDS}
    row.update(change_id=change_id, change_kind=kind, changed_at=at, client_employee_id=emp,
               set_fields=set_fields, **values)
    return tuple(row[f] for f in FIELDS)


def dim_rows(spark):
    base = {f.name: None for f in DIM_EMPLOYEES.fields}

    def emp(i, **kw):
        r = dict(base, client_employee_id=i, fullname=f"Name {i}", hire_date=dt.date(2020, 1, 1),
                 recent_hire_date=dt.date(2020, 1, 1), tenure=6, is_active=True, is_rehired=False,
                 is_early_attrition=False, loaded_at=dt.datetime(2026, 1, 1), source_file="employee_1.csv",
                 job_title="Nurse")
        r.update(kw)
        return tuple(r[f.name] for f in DIM_EMPLOYEES.fields)

    return spark.createDataFrame([emp("001"), emp("002", term_date=dt.date(2025, 6, 1), tenure=5, is_active=False),
                                  emp("003")], DIM_EMPLOYEES)


def test_validation_and_statuses(spark):
    edits = spark.createDataFrame([
        edit(1, "create", "001", fullname="Dup", hire_date=dt.date(2026, 1, 1)),
        edit(2, "create", "009", fullname="New", hire_date=dt.date(2026, 11, 1), work_email="a@b"),
        edit(3, "create", "010", fullname="New", hire_date=dt.date(2026, 12, 1)),
        edit(4, "patch", "777", ["job_title"], job_title="X"),
        edit(5, "delete", "888"),
        edit(6, "patch", "003", ["job_title"], job_title=None),
        edit(7, "patch", "003", ["fullname"], fullname="Later", at=dt.datetime(2026, 11, 6)),
        edit(8, "patch", "001", ["years_of_experience"], years_of_experience=Decimal("120.0")),
        edit(9, "delete", "002"),
        edit(10, "create", "", fullname="", hire_date=None),
    ], EDIT_DDL)
    checked = {r.change_id: (r.valid, r.reasons) for r in E.validate_changes(edits).collect()}
    assert checked[2] == (False, ["work_email"])
    assert checked[8] == (False, ["years_of_experience"])
    assert checked[10] == (False, ["client_employee_id", "fullname", "hire_date"])
    assert checked[6] == (True, [])
    statuses = {r.change_id: r.status for r in E.edit_statuses(edits, dim_rows(spark)).collect()}
    assert statuses == {1: "duplicate", 2: "invalid", 3: "applied", 4: "not_found", 5: "not_found",
                        6: "applied", 7: "duplicate", 8: "invalid", 9: "applied", 10: "invalid"}


def test_apply(spark):
    dim = dim_rows(spark)
    edits = spark.createDataFrame([
        edit(1, "create", "010", fullname="New", hire_date=dt.date(2027, 1, 10)),
        edit(2, "patch", "003", ["job_title", "term_date"], job_title=None, term_date=dt.date(2020, 3, 1)),
        edit(3, "delete", "002"),
        edit(4, "delete", "001"),
    ], EDIT_DDL)
    new_dim, statuses = E.apply_edits(dim, edits)
    rows = {r.client_employee_id: r for r in new_dim.collect()}
    assert len(rows) == 4
    created = rows["010"]
    assert (created.recent_hire_date, created.tenure, created.is_rehired, created.source_file) == \
        (dt.date(2027, 1, 10), -1, False, "api")
    patched = rows["003"]
    assert patched.job_title is None and patched.tenure == 0 and patched.is_early_attrition is True
    assert rows["002"].term_date == dt.date(2025, 6, 1) and rows["002"].tenure == 5 and not rows["002"].is_active
    deleted = rows["001"]
    assert deleted.term_date == dt.date(2026, 11, 5) and deleted.tenure == 6 and deleted.is_active is False
    assert deleted.loaded_at == dt.datetime(2026, 11, 5, 9)
