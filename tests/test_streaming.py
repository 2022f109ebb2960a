"""Attendance from streams of many small files equals a full build."""

from pyspark.sql import functions as F

from compare import spark_rows
from shiftledger.jobs import models as M
from shiftledger.plans import incremental as I
from shiftledger.plans.ingest import TIMESHEETS
from shiftledger.session import new_run_dir
from shiftledger.sources.store import TableStore
from shiftledger.streaming.attendance import stream_attendance


def _rows(df):
    return sorted(spark_rows(df), key=lambda row: tuple((x is None, repr(x)) for x in row))


def test_tied_and_late_files_lose_no_punch(spark, small_root):
    """Load times tie or differ by a microsecond, and half of the employees arrive last, in a second run."""
    emp, pun = M.employee_feed(spark, small_root), M.punch_feed(spark, small_root)
    half = F.abs(F.xxhash64("client_employee_id")) % 2
    day = F.abs(F.xxhash64("client_employee_id", "punch_apply_date")) % 3
    times = F.array(*[F.lit(f"2026-01-01 00:00:00{x}").cast("timestamp_ntz") for x in ("", "", ".000001")])
    pun = pun.withColumn("source_file", F.concat(F.lit("part_"), day)).withColumn("loaded_at", times[day.cast("int")])
    emp = emp.withColumn("loaded_at", times[0])
    folders = [new_run_dir(spark, "landing") for _ in range(2)]
    progress = new_run_dir(spark, "progress")
    store = TableStore(spark, new_run_dir(spark, "stream"))

    def run(progress):
        stream_attendance(spark, store, *folders, progress, "2026-12-31", files_per_batch=1).awaitTermination()
        return _rows(store.read(I.FACT_ATTENDANCE))

    emp.where(half == 0).coalesce(1).write.parquet(folders[0])
    for part in range(3):
        pun.where(day == part).coalesce(1).write.mode("append").parquet(folders[1])
    partial = run(progress)
    emp.where(half == 1).coalesce(1).write.mode("append").parquet(folders[0])
    whole = _rows(M.attendance_from_raw(emp, pun))
    assert len(partial) < len(whole)
    assert run(progress) == whole
    assert run(new_run_dir(spark, "progress")) == whole


def test_many_small_files_come_in_one_batch(spark, small_root):
    folders = [new_run_dir(spark, "landing") for _ in range(2)]
    emp, pun = M.employee_feed(spark, small_root), M.punch_feed(spark, small_root)
    emp.repartition(20).write.parquet(folders[0])
    pun.coalesce(1).write.parquet(folders[1])
    store = TableStore(spark, new_run_dir(spark, "stream"))
    stream_attendance(spark, store, *folders, new_run_dir(spark, "progress"), "2026-12-31").awaitTermination()
    assert store.cursor(TIMESHEETS)["epoch"] == 0
    assert store.read(I.FACT_ATTENDANCE).count() == M.attendance_from_raw(emp, pun).count()
