"""Maintain staging tables and daily attendance continuously from raw feed streams.

Both raw feeds are read as file streams and unioned into one stream with a
column per feed, so each micro-batch carries whatever employee and timesheet
rows arrived together.  A micro-batch first appends its rows to the raw tables
in one atomic commit that records the stream and the batch number (a replayed
batch is not appended twice), then refreshes every model from its own rows.
They are read back from the raw tables, since every use of a streaming batch
works it out again from its files.
Files may tie in load time or arrive out of order: punches that came before
their employee are picked up when the employee arrives, the later copy of a
punch stays, and whole employee-days are recomputed, so the final fact equals
a full build.  The rows of one source file must arrive in one file.  A stream
started with a new progress folder reads all files again; that repeats raw
rows but changes no model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.plans import incremental as I
from shiftledger.plans import ingest as P
from shiftledger.schemas import BRONZE_EMPLOYEES, BRONZE_TIMESHEETS
from shiftledger.sources.store import TableStore
from shiftledger.streaming.progress import batch_mark, is_committed

#: Data that one micro-batch takes of each feed.  Extracts are often small, and each batch costs the same few jobs.
BYTES_PER_BATCH = 64 << 20

FEEDS = {"employees": (P.EMPLOYEES, BRONZE_EMPLOYEES), "timesheets": (P.TIMESHEETS, BRONZE_TIMESHEETS)}


def _feed_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int | None) -> DataFrame:
    schema = FEEDS[feed][1]
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    rows = spark.readStream.schema(schema).option(*bound).parquet(folder)
    return rows.select(*[(F.struct(*schema.fieldNames()) if name == feed else F.lit(None).cast(other)).alias(name)
                         for name, (_, other) in FEEDS.items()])


def stream_attendance(spark: SparkSession, store: TableStore, employee_dir: str, punch_dir: str,
                      checkpoint_dir: str, as_of, files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once both feeds are consumed.

    A micro-batch takes up to ``BYTES_PER_BATCH`` of each feed, or ``files_per_batch`` files if given.
    """
    for table, schema in FEEDS.values():
        store.ensure(table, schema)
    stream = (_feed_stream(spark, employee_dir, "employees", files_per_batch)
              .unionByName(_feed_stream(spark, punch_dir, "timesheets", files_per_batch)))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        mark = batch_mark(spark, epoch_id)
        rows = {feed: batch.where(F.col(feed).isNotNull()).select(f"{feed}.*") for feed in FEEDS}
        if not is_committed(store.cursor(P.TIMESHEETS), mark):
            before = {table: store.entry(table)["parts"] for table, _ in FEEDS.values()}
            store.publish({table: {"df": rows[feed], "append": True, "cursor": mark}
                           for feed, (table, _) in FEEDS.items()})
            rows = {feed: store.read(table, parts=store.added_parts(table, before[table]))
                    for feed, (table, _) in FEEDS.items()}
        I.refresh_models(store, store.read(P.EMPLOYEES), store.read(P.TIMESHEETS), as_of,
                         new=I.NewRows(rows["employees"], rows["timesheets"]))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
