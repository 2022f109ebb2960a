"""Apply employee changes one after another as they arrive.

Changes land as Parquet files, later ones in later files.  Within a micro-batch
each change meets its employee's row as the change before it left it, so batches
of any size end alike.  The changed dimension, the outcome of every change and the
batch's number are published in one commit: a batch that is repeated after a stop
finds its number and does nothing.  ``files_per_batch`` bounds how many changes
of one employee come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftledger.plans import edits as E
from shiftledger.plans.incremental import DIM_EMPLOYEES
from shiftledger.session import materialized
from shiftledger.sources.store import TableStore
from shiftledger.streaming.progress import batch_mark, is_committed

EDIT_OUTCOMES = "ops.streamed_edit_outcomes"


def stream_edits(spark: SparkSession, store: TableStore, changes_dir: str, schema: T.StructType, checkpoint_dir: str,
                 files_per_batch: int = 8, available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once all changes are handled."""
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(changes_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        mark = batch_mark(spark, epoch_id)
        if is_committed(store.cursor(EDIT_OUTCOMES), mark):
            return
        dim, outcomes = E.apply_in_order(store.read(DIM_EMPLOYEES), materialized(batch))
        store.publish({DIM_EMPLOYEES: {"df": dim}, EDIT_OUTCOMES: {"df": outcomes, "append": True, "cursor": mark}})

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def edited_employees(store: TableStore) -> DataFrame:
    """The dimension with the number of streamed changes that were applied to each employee."""
    dim = store.read(DIM_EMPLOYEES)
    if not store.exists(EDIT_OUTCOMES):
        return dim.withColumn("applied_changes", F.lit(0).cast("long"))
    applied = store.read(EDIT_OUTCOMES).where("outcome = 'applied'").groupBy("client_employee_id").agg(F.count("*").alias("n"))
    return dim.join(applied, "client_employee_id", "left").select(*dim.columns, F.coalesce("n", F.lit(0)).alias("applied_changes"))
