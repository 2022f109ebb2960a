"""Loading inbox files into the raw tables, and checks of the load ledger.

``ingest_inbox`` lists the inbox, skips names already in the ledger,
tokenises the remaining discovered files, decides each file's outcome, binds
the records of loaded files to the raw tables by header name, and publishes
the raw rows and their ledger rows in one atomic commit: a run that stops at
any point leaves nothing half-loaded, and rerunning it loads every file
exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.session import materialized
from shiftledger.operators.merge import ntz_literal
from shiftledger.plans import ingest as P
from shiftledger.schemas import BRONZE_EMPLOYEES, BRONZE_TIMESHEETS, PROCESSED_FILES
from shiftledger.sources import inbox
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import EMPLOYEE_FEED, LOAD_LEDGER, PUNCH_FEED, read_table, table_path

OUTCOME_SCHEMA = ("file_name string, path string, table_name string, landed_at timestamp_ntz, status string, "
                  "record_count int, reason string, cause string")


def register_raw_layer(store: TableStore, tables_root: str) -> None:
    """Take the existing raw feeds and load ledger as the raw layer, without copying them."""
    store.register({
        P.EMPLOYEES: (table_path(tables_root, EMPLOYEE_FEED), BRONZE_EMPLOYEES),
        P.TIMESHEETS: (table_path(tables_root, PUNCH_FEED), BRONZE_TIMESHEETS),
        P.LEDGER: (table_path(tables_root, LOAD_LEDGER), PROCESSED_FILES),
    })


def kept_small(df: DataFrame, schema: str | None = None) -> DataFrame:
    """A table with one row per file, worked out once and kept in the plan of whatever reads it."""
    rows = df.toArrow()
    return df.sparkSession.createDataFrame(rows, schema) if schema else df.sparkSession.createDataFrame(rows)


def ingest_inbox(spark: SparkSession, store: TableStore, inbox_root: str,
                 run_time: dt.datetime | None = None, on_step=None, files: DataFrame | None = None,
                 record_as: dict | None = None) -> tuple[DataFrame, dict]:
    """Load new files from ``inbox_root``; return per-file outcomes and the raw parts added.

    ``on_step`` (optional) is called with a step name - 'listed', 'tokenised',
    'written', 'committed' - as the load progresses.  ``files`` limits the
    load to these rows of the inbox's listing (a micro-batch of a stream).  ``record_as``
    ({"table": name, "cursor": {...}}) appends the outcomes and the time of the
    run to that table in the same commit as the data, with the given cursor.
    """
    step = on_step or (lambda name: None)
    run_time = run_time or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    ledger = store.read(P.LEDGER)
    files = files if files is not None else inbox.list_files(spark, inbox_root)
    candidates = (P.classify(files).filter("discovered")
                  .join(ledger.select("file_name"), "file_name", "left_anti"))
    paths = [r.path for r in candidates.select("path").collect()]
    step("listed")
    tokens = materialized(inbox.tokenize(inbox.read_contents(spark, paths)))
    step("tokenised")
    outcomes = kept_small(P.file_outcomes(files, tokens, ledger.select("file_name")), OUTCOME_SCHEMA)
    after = ledger.agg(F.max("processed_at")).first()[0]
    loaded = kept_small(P.load_times(outcomes.filter(F.col("status") == "loaded"), after, run_time))
    targets = {r.table_name for r in loaded.select("table_name").collect()}
    before = {name: dict((store.entry(name) or {}).get("parts", {})) for name, _ in P.TARGETS.values()}
    extra = {}
    if record_as is not None:
        record = store.appended(record_as["table"], outcomes.withColumn("run_time", ntz_literal(run_time)))
        extra[record_as["table"]] = {**record, "cursor": record_as.get("cursor")}
    if not targets:
        if extra:
            store.publish(extra)
        return outcomes, {}
    store.publish({
        **{name: {"df": P.bind_records(tokens, loaded, name, columns), "append": True}
           for name, columns in P.TARGETS.values() if name in targets},
        P.LEDGER: store.appended(P.LEDGER, P.ledger_rows(loaded)),
        **extra,
    }, before_commit=lambda: step("written"))
    step("committed")
    return outcomes, {name: store.added_parts(name, before[name]) for name in before}


def inbox_file_audit(spark: SparkSession, inbox_root: str, ledger: DataFrame) -> DataFrame:
    """Every file of the inbox with what a load would find, without loading anything."""
    files = inbox.list_files(spark, inbox_root)
    tokens = inbox.tokenize(inbox.read_contents(spark, [r.path for r in files.select("path").collect()]))
    return P.inbox_audit(files, tokens, ledger.select("file_name")).drop("source_path", "landed_at")


def reconcile_ledger_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file name in the ledger or the raw feeds: rows present versus rows recorded."""
    ledger = read_table(spark, root, LOAD_LEDGER, ["file_name", "table_name", "record_count"])
    emp = (read_table(spark, root, EMPLOYEE_FEED, ["source_file"]).groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("emp_rows")))
    pun = (read_table(spark, root, PUNCH_FEED, ["source_file"]).groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("punch_rows")))
    feeds = emp.join(pun, "source_file", "full").withColumnRenamed("source_file", "file_name")
    j = ledger.join(feeds, "file_name", "full")
    table = F.coalesce(F.col("table_name"),
                       F.when(F.col("emp_rows").isNotNull(), F.lit(P.EMPLOYEES)).otherwise(F.lit(P.TIMESHEETS)))
    feed_rows = F.coalesce(F.when(table == P.EMPLOYEES, F.col("emp_rows"))
                           .when(table == P.TIMESHEETS, F.col("punch_rows")), F.lit(0)).cast("long")
    status = (F.when(F.col("_lt").isNull(), F.lit("no_ledger_row"))
              .when(F.col("ledger_count").isNull(), F.lit("count_unknown"))
              .when(F.col("_feed_rows") == F.col("ledger_count"), F.lit("ok"))
              .when(F.col("_feed_rows") == 0, F.lit("no_rows"))
              .otherwise(F.lit("count_mismatch")))
    out = j.select("file_name", table.alias("table_name"), feed_rows.alias("_feed_rows"),
                   F.col("record_count").alias("ledger_count"), F.col("table_name").alias("_lt"))
    return out.select("file_name", "table_name", F.col("_feed_rows").alias("feed_rows"), "ledger_count",
                      status.alias("status"))


def init_tables(store: TableStore, tables_root: str | None = None) -> DataFrame:
    """Create every warehouse table with its declared schema if absent; safe to repeat.

    With ``tables_root``, the existing raw feeds and ledger there become the
    raw layer.  Returns each table with its column count, part count and rows.
    """
    from shiftledger.schemas import TABLES

    if tables_root is not None and not store.exists(P.LEDGER):
        register_raw_layer(store, tables_root)
    for name, schema in TABLES.items():
        store.ensure(name, schema)
    spark = store.spark
    rows = [(name, len(TABLES[name].fields), len(store.parts(name)), store.read(name).count())
            for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, columns int, parts int, row_count long")
