"""Incremental refreshes end equal to full builds; a repeated refresh changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from shiftledger.jobs import models as M
from shiftledger.jobs import refresh as R
from shiftledger.operators import merge
from shiftledger.plans import incremental as I
from shiftledger.session import materialized_within, new_run_dir, shared_dir
from shiftledger.sources.store import TableStore


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same(a, b):
    return sorted(spark_rows(a), key=_key) == sorted(spark_rows(b.select(*a.columns)), key=_key)


@pytest.mark.parametrize("inc,full", [
    (R.stg_employees_refresh, M.stg_employees_build),
    (R.stg_timesheets_refresh, M.stg_timesheets_build),
    (R.dim_employees_refresh, M.dim_employees_build),
    (R.fact_attendance_refresh, M.fact_attendance_build),
])
@pytest.mark.parametrize("dataset", ["small_root", "odd_root"])
def test_refresh_equals_build(spark, request, dataset, inc, full):
    root = request.getfixturevalue(dataset)
    assert same(inc(spark, root), full(spark, root))


def test_second_refresh_changes_nothing(spark, small_root):
    store = TableStore(spark, new_run_dir(spark, "test-refresh"))
    emp, pun = M.employee_feed(spark, small_root), M.punch_feed(spark, small_root)
    I.refresh_models(store, emp, pun, "2026-12-31")
    before = {t: store.entry(t)["parts"] for t in (I.STG_EMPLOYEES, I.STG_TIMESHEETS, I.FACT_ATTENDANCE)}
    assert I.refresh_stg_employees(store, emp) is False
    assert I.refresh_stg_timesheets(store, pun, emp) == []
    assert I.refresh_fact_attendance(store) == []
    after = {t: store.entry(t)["parts"] for t in before}
    assert before == after


def test_longer_calendar_and_resent_employees(spark, small_root):
    store = TableStore(spark, new_run_dir(spark, "test-calendar"))
    emp, pun = M.employee_feed(spark, small_root), M.punch_feed(spark, small_root)
    I.refresh_models(store, emp, pun, "2026-12-31", end="2025-12-31")
    assert store.read(I.DIM_DATE).count() == 365
    I.ensure_dim_date(store)
    I.refresh_fact_attendance(store)
    assert store.read(I.DIM_DATE).count() == 730
    assert same(store.read(I.FACT_ATTENDANCE), M.fact_attendance_build(spark, small_root))
    again = emp.withColumn("loaded_at", F.lit("2027-01-05 00:00:00").cast("timestamp_ntz"))
    I.refresh_stg_employees(store, again)
    seen = store.read(I.FACT_ATTENDANCE).select("client_employee_id").distinct()
    idle = store.read(I.STG_EMPLOYEES).join(seen, "client_employee_id", "left_anti").count()
    assert idle or I.refresh_fact_attendance(store) == []


def test_joins_of_large_tables_shuffle_only_likely_rows(spark):
    large = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).cast("int").alias("a"), F.col("id").cast("string").alias("b"))
    keys = spark.createDataFrame([(None, "0"), (7, "7"), (7, "7"), (8, "9"), (-1, "1")], "a long, b string")
    kept, gone = merge.semi_join_few(large, keys, ["a", "b"]), merge.anti_join_few(large, keys, ["a", "b"])
    assert sorted(map(str, kept.collect())) == ["Row(a=7, b='7')", "Row(a=None, b='0')"]
    assert gone.count() == 19_998 and gone.distinct().count() == 19_998 and gone.where("b IN ('0', '7')").isEmpty()
    assert merge._with_likely(large, keys, ["a", "b"]).where("_likely").count() < 10


def test_rows_materialized_within_a_block_leave_no_folder(spark):
    root = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    with materialized_within(spark.range(5)) as kept:
        assert kept.count() == 5 and len(set(os.listdir(root)) - before) == 1
    assert set(os.listdir(root)) == before
