"""Approximate reports within their stated error, and the attrition model on held-out rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shiftledger.jobs import models, reports
from shiftledger.plans import attrition as A
from shiftledger.plans import forecast


def test_headcount_within_five_percent(spark, odd_root):
    stg = models.stg_timesheets_build(spark, odd_root)
    exact = {r.punch_apply_date: r.n for r in stg.filter("punch_apply_date BETWEEN '2025-01-01' AND '2026-12-31'")
             .groupBy("punch_apply_date").agg(F.count_distinct("client_employee_id").alias("n")).collect()}
    got = {r.punch_apply_date: r.employees for r in reports.approx_daily_headcount(spark, odd_root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_percentiles_within_rank_error(spark, odd_root):
    stg = models.stg_timesheets_build(spark, odd_root).filter(F.col("hours_worked").isNotNull())
    values = {}
    for r in stg.select("department_name", F.col("hours_worked").cast("double").alias("h")).collect():
        values.setdefault(r.department_name, []).append(r.h)
    for r in reports.approx_hours_percentiles(spark, odd_root).collect():
        xs = values[r.department_name]
        n = len(xs)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x < v for x in xs) <= (q + 0.01) * n


def test_sample_is_an_independent_one_percent_draw(spark, odd_root):
    """Overall size within four standard deviations; per-department deviations beyond
    4*sqrt(0.0099 n) + 1 are each about a 1-in-1000 event for an independent draw, so at
    most one is expected by chance among a few hundred departments."""
    stg = models.stg_timesheets_build(spark, odd_root)
    key = ["client_employee_id", "punch_apply_date", "punch_in_datetime"]
    sample = reports.punch_audit_sample(spark, odd_root)
    assert sample.count() == sample.dropDuplicates(key).count()
    assert sample.exceptAll(stg.select(*sample.columns)).count() == 0
    total = stg.count()
    assert abs(sample.count() - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1
    n = {r.department_name: r["count"] for r in stg.groupBy("department_name").count().collect()}
    k = {r.department_name: r["count"] for r in sample.groupBy("department_name").count().collect()}
    outside = [d for d, t in n.items() if abs(k.get(d, 0) - 0.01 * t) > 4 * math.sqrt(0.0099 * t) + 1]
    assert len(outside) <= 1


def test_attrition_beats_base_rate_on_held_out_rows(spark):
    root = data_dir("sf0.1")
    if not os.path.exists(os.path.join(root, "employee_feed.parquet")):
        pytest.skip("no sf0.1 tables")
    train = A.training_rows(models.dim_employees(spark, root))
    held = F.pmod(F.xxhash64(F.lit("holdout"), "client_employee_id"), F.lit(5)) == 0
    fit_rows, test_rows = train.filter(~held), train.filter(held)
    rate = fit_rows.agg(F.avg("label")).first()[0]
    scored = A.score(A.fit(fit_rows), test_rows).join(test_rows.select("client_employee_id", "label"),
                                                     "client_employee_id")
    base = test_rows.withColumn("risk", F.lit(rate))
    assert A.log_loss(scored) <= A.log_loss(base) + 0.01
    risks = reports.early_attrition_risk(spark, root)
    assert risks.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_forecast_matches_direct_fit(spark, small_root):
    fact = models.fact_attendance_build(spark, small_root)
    monthly = {}
    for r in forecast.monthly_hours(fact).collect():
        monthly.setdefault(r.department_name, []).append((r.month, r.hours))
    last = max(m for rows in monthly.values() for m, _ in rows)
    got = {r.department_name: r.forecast_hours for r in forecast.department_hours_forecast(fact).collect()}
    assert got.keys() == monthly.keys()
    for dept, rows in monthly.items():
        hours = {(m.year - last.year) * 12 + m.month - last.month: h for m, h in rows}
        pts = [(x, hours.get(x, 0.0)) for x in range(max(-5, min(hours)), 1)]
        n = len(pts)
        sx, sy = sum(x for x, _ in pts), sum(y for _, y in pts)
        sxx, sxy = sum(x * x for x, _ in pts), sum(x * y for x, y in pts)
        d = n * sxx - sx * sx
        slope = (n * sxy - sx * sy) / d if d else 0.0
        want = max(0.0, (sy - slope * sx) / n + slope)
        assert got[dept] == pytest.approx(round(want, 2), abs=0.011)
