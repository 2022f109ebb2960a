"""Inbox loading on a small inbox written by the test, checked against a plain reading."""

import csv
import datetime as dt
import io
import os
import tempfile

import pytest

from shiftledger.jobs import ingest as J
from shiftledger.plans import ingest as P
from shiftledger.schemas import BRONZE_EMPLOYEES, BRONZE_TIMESHEETS, PROCESSED_FILES, PUNCH_COLUMNS
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore

TS_HEADER = "|".join(PUNCH_COLUMNS)
# Made-up extract files for the test, with every header and record flaw the loader handles.
FILES = {
    "incoming/timesheet_20260101_a.csv": TS_HEADER + "\n000001||Dept A||||x|\"q\"\"t\"|8.00|2026-01-01|"
                                         "2026-01-01 08:00:00|2026-01-01 16:00:00||\r\n\n",
    "incoming/timesheet_20260101_b.csv": "punch_in_datetime,CLIENT_EMPLOYEE_ID,pay_code\n"
                                         "2026-01-02 08:00:00,000002,\"A|B\"\n2026-01-03 08:00:00,000002,\"multi\r\nline\"\n",
    "incoming/timesheet_20260101_ragged.csv": TS_HEADER + "\n000003|x\n",
    "incoming/timesheet_20260101_unknown.csv": TS_HEADER + "|badge_zone\n" + "|" * 14 + "\n",
    "incoming/timesheet_20260101_header.csv": TS_HEADER + "\n",
    "incoming/employee_20260101_zero.csv": "",
    "incoming/employee_20260101_bom.csv": "﻿client_employee_id|first_name\n000009|Ann\n",
    "incoming/Employee_20260101_x.CSV": "client_employee_id\n1\n",
    "incoming/old/timesheet_20260101_c.csv": TS_HEADER + "\n",
    "incoming/timesheet_20250101_loaded.csv": TS_HEADER + "\n",
}


@pytest.fixture(scope="module")
def inbox():
    root = tempfile.mkdtemp(prefix="inbox-")
    for rel, body in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return root


@pytest.fixture()
def store(spark):
    s = TableStore(spark, new_run_dir(spark, "test-ingest"))
    empty_emp = spark.createDataFrame([], BRONZE_EMPLOYEES)
    empty_ts = spark.createDataFrame([], BRONZE_TIMESHEETS)
    ledger = spark.createDataFrame([("timesheet_20250101_loaded.csv", P.TIMESHEETS, dt.datetime(2026, 1, 1), 0)],
                                   PROCESSED_FILES)
    s.publish({P.EMPLOYEES: {"df": empty_emp}, P.TIMESHEETS: {"df": empty_ts}, P.LEDGER: {"df": ledger}})
    return s


def test_outcomes(spark, store, inbox):
    outcomes, _ = J.ingest_inbox(spark, store, inbox, dt.datetime(2026, 6, 1))
    got = {r.file_name: (r.status, r.record_count) for r in outcomes.collect()}
    assert got == {
        "timesheet_20260101_a.csv": ("loaded", 1),
        "timesheet_20260101_b.csv": ("loaded", 2),
        "timesheet_20260101_ragged.csv": ("rejected", None),
        "timesheet_20260101_unknown.csv": ("rejected", None),
        "timesheet_20260101_header.csv": ("loaded", 0),
        "employee_20260101_zero.csv": ("rejected", None),
        "employee_20260101_bom.csv": ("rejected", None),
        "timesheet_20250101_loaded.csv": ("skipped", None),
    }


def test_records_bound_by_name(spark, store, inbox):
    _, parts = J.ingest_inbox(spark, store, inbox, dt.datetime(2026, 6, 1))
    rows = store.read(P.TIMESHEETS, parts=parts[P.TIMESHEETS]).collect()
    want = []
    for name in ["timesheet_20260101_a.csv", "timesheet_20260101_b.csv"]:
        body = FILES[f"incoming/{name}"]
        delim = "|" if "|" in body.split("\n", 1)[0] else ","
        records = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=delim) if r]
        header = [h.lower() for h in records[0]]
        for rec in records[1:]:
            want.append(tuple(rec[header.index(c)] if c in header else None for c in PUNCH_COLUMNS) + (name,))
    got = [tuple(r[c] for c in PUNCH_COLUMNS) + (r.source_file,) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(g[PUNCH_COLUMNS.index("pay_code")] == "multi\r\nline" for g in got)
    times = {r.source_file: r.loaded_at for r in rows}
    assert times["timesheet_20260101_a.csv"] < times["timesheet_20260101_b.csv"]


@pytest.mark.parametrize("stop_at", ["listed", "tokenised", "written"])
def test_resume_after_stop(spark, store, inbox, stop_at):
    class Stop(Exception):
        pass

    def stop(name):
        if name == stop_at:
            raise Stop()

    with pytest.raises(Stop):
        J.ingest_inbox(spark, store, inbox, dt.datetime(2026, 6, 1), on_step=stop)
    assert store.read(P.LEDGER).count() == 1
    J.ingest_inbox(spark, store, inbox, dt.datetime(2026, 6, 1))
    again, _ = J.ingest_inbox(spark, store, inbox, dt.datetime(2026, 6, 2))
    assert store.read(P.TIMESHEETS).count() == 3
    assert store.read(P.LEDGER).groupBy("file_name").count().filter("count > 1").count() == 0
    assert {r.status for r in again.collect() if r.file_name.endswith("_a.csv")} == {"skipped"}


def test_audit(spark, inbox):
    ledger = spark.createDataFrame([("timesheet_20250101_loaded.csv",)], "file_name string")
    rows = {r.path: r for r in J.inbox_file_audit(spark, inbox, ledger).collect()}
    assert len(rows) == len(FILES)
    assert rows["incoming/Employee_20260101_x.CSV"].discovered is False
    assert rows["incoming/old/timesheet_20260101_c.csv"].discovered is False
    bom = rows["incoming/employee_20260101_bom.csv"]
    assert bom.header_columns[0] == "﻿client_employee_id"
    assert bom.unknown_columns == ["﻿client_employee_id"]
    assert rows["incoming/timesheet_20260101_ragged.csv"].ragged_records == 1
    zero = rows["incoming/employee_20260101_zero.csv"]
    assert (zero.delimiter, zero.header_columns, zero.record_count) == (None, None, None)
    b = rows["incoming/timesheet_20260101_b.csv"]
    assert b.delimiter == "," and len(b.missing_columns) == 11 and b.unknown_columns == []
    assert rows["incoming/timesheet_20250101_loaded.csv"].already_loaded is True


def test_bad_files_affect_only_themselves(spark, store, tmp_path):
    # Deliberately broken files, made up for this test.
    files = {
        "timesheet_[1].csv": "client_employee_id|punch_in_comment\n000001|".encode() + b"x" * 200_000 + b"\n",
        "timesheet_latin.csv": "client_employee_id|pay_code\n000001|é\n".encode("latin-1"),
        "timesheet_twice.csv": b"client_employee_id|pay_code|PAY_CODE\n000001|a|b\n",
        "timesheet_fine.csv": b"client_employee_id|pay_code\n000001|a\n",
    }
    (tmp_path / "incoming").mkdir()
    for name, body in files.items():
        (tmp_path / "incoming" / name).write_bytes(body)
    outcomes, _ = J.ingest_inbox(spark, store, str(tmp_path), dt.datetime(2026, 6, 1))
    assert {r.file_name: (r.status, r.reason) for r in outcomes.collect()} == {
        "timesheet_[1].csv": ("loaded", None), "timesheet_fine.csv": ("loaded", None),
        "timesheet_latin.csv": ("rejected", "not UTF-8"),
        "timesheet_twice.csv": ("rejected", "repeated columns: pay_code")}


def test_appended_metadata_stays_in_few_parts(spark):
    s = TableStore(spark, new_run_dir(spark, "test-appended"))
    for i in range(7):
        s.publish({"ops.log": s.appended("ops.log", spark.range(i, i + 1), most_parts=3)})
        assert len(s.parts("ops.log")) <= 3
    assert sorted(r.id for r in s.read("ops.log").collect()) == list(range(7))
