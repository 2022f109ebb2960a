"""Plan shape: filters reach the scan, no row-at-a-time Python, dedup limits before the shuffle."""

import re

from pyspark.sql import functions as F

from rows import punches
from shiftledger.jobs import models
from shiftledger.plans import staging
from shiftledger.session import materialized


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_reaches_scan(spark, small_root):
    text = plan(models.punch_feed(spark, small_root, loaded_before="2026-01-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at" in text


def test_fact_plan_has_no_python_and_no_calendar_join(spark, small_root):
    text = plan(models.fact_attendance_build(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Range" not in text


def test_staging_shuffles_raw_punches_once(spark, small_root):
    df = models.stg_timesheets(spark, small_root)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
    text = plan(df)
    # one exchange of the raw punches and one of the distinct employee ids
    assert text.count("hashpartitioning(client_employee_id#") == 2
    assert "RoundRobinPartitioning" not in text


def test_punches_are_stored_sorted_out(spark, small_root):
    """Storing staged punches and rejects takes one shuffle of the raw punches, and none of the typed ones."""
    settled = staging.settled_punches(models.punch_feed(spark, small_root), models.employee_ids(spark, small_root))
    assert plan(settled).count("hashpartitioning(client_employee_id#") == 2
    stored = materialized(settled)
    assert "Exchange" not in plan(staging.staged_from_settled(stored)) + plan(staging.rejects_from_settled(stored))
    assert stored.count() == models.stg_timesheets(spark, small_root).count() + models.stg_timesheets_rejects(spark, small_root).count()


def test_punches_are_shuffled_with_their_texts_as_one(spark, small_root):
    text = models.stg_timesheets(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Project \[client_employee_id#\d+, punch_apply_date#\d+, loaded_at#\d+, \w+\(", text)


def test_joined_texts_come_back_exactly(spark):
    """Made-up texts of the marks that joined texts are written with, beside NULL and empty ones."""
    texts = ["", None, "null", '"', '","', "\\", "\\u0041", "]", " a|b\n\r\t\x00\x1f\u2028é\U0001f600 "]
    rows = [{"client_employee_id": str(i), "pay_code": a, "home_department_name": b, "source_file": c or "f"}
            for i, (a, b, c) in enumerate((a, b, c) for a in texts for b in texts for c in texts)]
    raw = punches(spark, *rows)
    assert sorted(map(repr, staging._partitioned_by_day(raw, 3).collect())) == sorted(map(repr, raw.collect()))


def test_scan_reads_only_needed_columns(spark, small_root):
    text = plan(models.employee_ids(spark, small_root))
    assert "ReadSchema: struct<client_employee_id:string>" in text


def test_staging_tasks_follow_the_number_of_punches(spark, small_root, monkeypatch):
    monkeypatch.setattr(staging, "PUNCHES_PER_TASK", 100, raising=False)
    held = models.stg_timesheets(spark, small_root).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 400
