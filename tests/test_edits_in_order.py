"""Several changes of one employee end as if they had been made singly."""

import os
from functools import reduce

import pytest

from compare import spark_rows
from shiftledger.jobs import models as M
from shiftledger.plans import edits as E
from shiftledger.plans.incremental import DIM_EMPLOYEES
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import EMPLOYEE_EDITS, read_table
from shiftledger.streaming.edits import EDIT_OUTCOMES, edited_employees, stream_edits

# Made-up changes: id, day, kind, employee, fields set and their values.
CHANGES = [
    (1, 1, "patch", "new", {"job_code": "too early"}), (2, 2, "create", "new", {"fullname": "N", "hire_date": "2025-01-01"}),
    (3, 3, "create", "new", {"fullname": "again", "hire_date": "2020-01-01"}), (4, 4, "delete", "new", {}),
    (5, 5, "patch", "new", {"term_date": None, "recent_hire_date": "2022-01-01"}), (6, 6, "patch", "new", {"work_email": "no address"}),
    (8, 7, "patch", "new", {"hire_date": "2022-01-01"}), (7, 7, "patch", "new", {"hire_date": "2021-01-01", "job_code": "J"})]


def _rows(df):
    return sorted(map(repr, spark_rows(df)))


@pytest.fixture(scope="module")
def start(spark, small_root):
    """A small dimension, the made-up changes, and more for some of its employees."""
    dim = M.materialized(M.dim_employees(spark, small_root).orderBy("client_employee_id").limit(6))
    edits = read_table(spark, small_root, EMPLOYEE_EDITS)
    ids = [r[0] for r in dim.select("client_employee_id").collect()]
    changes = CHANGES + [(10 + n, n % 3 + 1, kind, ids[n % 2], fields) for n, (kind, fields) in enumerate([
        ("patch", {"recent_hire_date": "2026-02-01"}), ("delete", {}), ("patch", {"is_active": True}), ("delete", {}), ("patch", {"term_date": "2026-03-01"})])]
    rows = [{"change_id": i, "changed_at": f"2026-05-0{day} 12:00:00", "change_kind": kind, "client_employee_id": who,
             "set_fields": list(fields), **fields} for i, day, kind, who, fields in changes]
    text = spark.createDataFrame([[str(r[c]) if r.get(c) is not None and c != "set_fields" else None for c in edits.columns] + [r["set_fields"]]
                                  for r in rows], ", ".join(f"`{c}` string" for c in edits.columns) + ", listed array<string>")
    typed = text.select(*[(text["listed"] if f.name == "set_fields" else text[f.name].cast(f.dataType)).alias(f.name)
                          for f in edits.schema.fields])
    return dim, M.materialized(typed), [r["change_id"] for r in sorted(rows, key=lambda r: (r["changed_at"], r["change_id"]))]


def test_as_if_made_singly(spark, start):
    dim, edits, order = start
    singly = reduce(lambda d, i: M.materialized(E.apply_edits(d, edits.where(f"change_id = {i}"))[0]), order, dim)
    together, outcomes = E.apply_in_order(dim, edits)
    assert _rows(together) == _rows(singly)
    got = {r.change_id: r.outcome for r in outcomes.collect()}
    assert {i: got[i] for i in range(1, 9)} == {
        1: "not_found", 2: "applied", 3: "already_there", 4: "applied", 5: "applied", 6: "invalid", 7: "applied", 8: "applied"}


def test_batches_and_restarts_end_alike(spark, start):
    dim, edits, order = start
    store, folder, progress = TableStore(spark, new_run_dir(spark, "edits")), new_run_dir(spark, "changes"), new_run_dir(spark, "progress")
    store.publish({DIM_EMPLOYEES: {"df": dim}})
    for part, ids in enumerate((order[:5], order[5:9], order[9:])):
        edits.where(edits.change_id.isin(ids)).coalesce(1).write.mode("append").parquet(folder)
        if part != 1:  # the second and third file arrive while the stream is stopped
            stream_edits(spark, store, folder, edits.schema, progress, files_per_batch=1).awaitTermination()
    assert _rows(store.read(DIM_EMPLOYEES)) == _rows(E.apply_in_order(dim, edits)[0])
    assert store.read(EDIT_OUTCOMES).count() == len(order)
    # A stream whose last batch was published but not noted as done repeats it.
    for name in os.listdir(f"{progress.removeprefix('file:')}/commits"):
        if name.lstrip(".").startswith("2"):
            os.remove(f"{progress.removeprefix('file:')}/commits/{name}")
    stream_edits(spark, store, folder, edits.schema, progress).awaitTermination()
    assert store.read(EDIT_OUTCOMES).count() == len(order)
    assert {r.client_employee_id: r.applied_changes for r in edited_employees(store).collect()}["new"] == 5
