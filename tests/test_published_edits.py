"""A batch of employee edits is published with the status of every change."""

from compare import spark_rows
from shiftledger.jobs import edits as J
from shiftledger.jobs import models as M
from shiftledger.plans import edits as E
from shiftledger.plans import incremental as I
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import EMPLOYEE_EDITS, read_table


def test_edits_and_statuses_are_published_together(spark, small_root):
    store = TableStore(spark, new_run_dir(spark, "edits"))
    dim = M.materialized(M.dim_employees(spark, small_root))
    store.publish({I.DIM_EMPLOYEES: {"df": dim, "cursor": {"loaded_at": "2026-01-01T00:00:00"}}})
    edits = read_table(spark, small_root, EMPLOYEE_EDITS)
    J.publish_edits(store, edits)
    expected, statuses = E.apply_edits(dim, edits)
    for table, want in ((I.DIM_EMPLOYEES, expected), (J.EDIT_STATUSES, statuses)):
        assert sorted(map(repr, spark_rows(store.read(table)))) == sorted(map(repr, spark_rows(want)))
    assert store.cursor(I.DIM_EMPLOYEES) == {"loaded_at": "2026-01-01T00:00:00"}
