"""The staging and mart builds agree with their DuckDB statements on whole tables."""

import pytest

from shiftledger.jobs import models as M
from shiftledger.plans import duckdb_sql as Q

from compare import assert_same

CASES = [
    (M.stg_employees_build, Q.STG_EMPLOYEES_BUILD),
    (M.stg_employees_rejects, Q.STG_EMPLOYEES_REJECTS),
    (M.stg_timesheets_build, Q.STG_TIMESHEETS_BUILD),
    (M.stg_timesheets_rejects, Q.STG_TIMESHEETS_REJECTS),
    (M.dim_employees_build, Q.DIM_EMPLOYEES_BUILD),
    (M.fact_attendance_build, Q.FACT_ATTENDANCE_BUILD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["small_root", "odd_root"])
def test_build_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_same(job(spark, root), root, sql)
