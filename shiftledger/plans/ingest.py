"""Inbox ingestion as DataFrame plans over file listings and file tokens.

A file is discovered when it lies directly in the incoming folder and its
name matches ``employee_*.csv`` or ``timesheet_*.csv`` (case-sensitive).  A
discovered file is skipped when its name is already in the load ledger
(whatever its content), rejected when it has no header, names a column the
target table lacks (names compare case-insensitively) or has a record whose
field count differs from the header's, and loaded otherwise.  Loaded records
are bound to the target's columns by header name; absent columns are NULL and
empty fields stay ''.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.schemas import EMPLOYEE_COLUMNS, PUNCH_COLUMNS

EMPLOYEES = "bronze.employees"
TIMESHEETS = "bronze.timesheets"
LEDGER = "bronze.processed_files"

# Target table and its columns, by file name prefix.
TARGETS = {
    "employee": (EMPLOYEES, EMPLOYEE_COLUMNS),
    "timesheet": (TIMESHEETS, PUNCH_COLUMNS),
}
INCOMING = "incoming"
NAME_PATTERN = r"^(employee|timesheet)_.*\.csv\z"


def _target_lit(column: str) -> object:
    """The target table's column list as an array literal, chosen by table name."""
    expr = None
    for table, cols in TARGETS.values():
        arr = F.array(*[F.lit(c) for c in cols])
        expr = F.when(F.col("table_name") == table, arr) if expr is None else expr.when(
            F.col("table_name") == table, arr)
    return expr.alias(column)


def classify(files: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """Add ``discovered`` and ``table_name`` (NULL when not discovered)."""
    direct = F.col("rel_path").rlike(r"^\Q" + incoming + r"\E/[^/]+\z")
    matches = F.col("file_name").rlike(NAME_PATTERN)
    discovered = direct & matches
    table = F.when(discovered, F.when(F.col("file_name").startswith("employee_"), F.lit(EMPLOYEES))
                   .otherwise(F.lit(TIMESHEETS)))
    return files.withColumn("discovered", discovered).withColumn("table_name", table)


def file_profiles(tokens: DataFrame) -> DataFrame:
    """Per file: delimiter, header, record count and ragged record count."""
    by_size = tokens.groupBy("path", F.size("fields").alias("n")).agg(
        F.first("delimiter", ignorenulls=True).alias("delimiter"),
        F.first(F.when(F.col("kind") == "header", F.col("fields")), ignorenulls=True).alias("header_columns"),
        F.count_if(F.col("kind") == "record").alias("records"))
    files = by_size.groupBy("path").agg(
        F.first("delimiter", ignorenulls=True).alias("delimiter"),
        F.first("header_columns", ignorenulls=True).alias("header_columns"),
        F.sum("records").alias("record_count"),
        F.collect_list(F.struct("n", "records")).alias("_sizes"))
    fitting = F.aggregate(F.filter("_sizes", lambda s: s.n == F.size("header_columns")), F.lit(0).cast("long"),
                          lambda total, s: total + s.records)
    return files.withColumn("ragged_records", F.col("record_count") - fitting).drop("_sizes")


def _header_checks(df: DataFrame) -> DataFrame:
    """missing_columns and unknown_columns for discovered files (NULL otherwise)."""
    lower_header = F.transform(F.col("header_columns"), lambda x: F.lower(x))
    target = F.col("_target")
    missing = F.filter(target, lambda c: ~F.array_contains(lower_header, c))
    unknown = F.filter(F.col("header_columns"), lambda h: ~F.array_contains(target, F.lower(h)))
    ok = F.col("discovered") & F.col("header_columns").isNotNull()
    return (df.withColumn("_target", _target_lit("_target"))
            .withColumn("missing_columns", F.when(ok, missing))
            .withColumn("unknown_columns", F.when(ok, unknown))
            .drop("_target"))


def inbox_audit(files: DataFrame, tokens: DataFrame, ledger_names: DataFrame) -> DataFrame:
    """One row per file in the inbox, with what loading it would find.

    ``path`` is relative to the inbox root; ``source_path`` is the full path.
    """
    classified = classify(files)
    profiled = classified.join(file_profiles(tokens), "path", "left")
    audited = _header_checks(profiled)
    loaded = ledger_names.select(F.col("file_name").alias("_ln")).dropDuplicates()
    empty = F.col("length") == 0
    return (audited.join(loaded, audited["file_name"] == loaded["_ln"], "left")
            .select(F.col("rel_path").alias("path"), F.col("path").alias("source_path"), "landed_at", "discovered", "table_name",
                    F.when(~empty, F.col("delimiter")).alias("delimiter"),
                    F.when(~empty, F.col("header_columns")).alias("header_columns"),
                    "missing_columns", "unknown_columns",
                    F.when(~empty, F.col("record_count")).alias("record_count"),
                    F.when(~empty, F.col("ragged_records")).cast("long").alias("ragged_records"),
                    F.col("_ln").isNotNull().alias("already_loaded")))


def file_outcomes(files: DataFrame, tokens: DataFrame, ledger_names: DataFrame) -> DataFrame:
    """Per discovered file: status (skipped, rejected, loaded), record count and reason."""
    invalid = tokens.filter(F.col("kind") == "invalid").select(
        F.col("path").alias("source_path"), F.element_at("fields", 1).alias("problem"))
    audit = inbox_audit(files, tokens, ledger_names).filter("discovered").join(invalid, "source_path", "left")
    names = F.transform("header_columns", lambda c: F.lower(c))
    repeated = F.array_distinct(F.filter(names, lambda c: F.size(F.filter(names, lambda x: x == c)) > 1))
    audit = audit.withColumn("problem", F.coalesce("problem", F.when(
        F.size(repeated) > 0, F.concat(F.lit("repeated columns: "), F.array_join(repeated, ", ")))))
    ragged = F.concat(F.col("ragged_records").cast("string"), F.lit(" records with a wrong field count"))
    # The first that applies: condition, cause and what to tell.
    refusals = [
        (F.col("problem").isNotNull(), "unreadable", F.col("problem")),
        (F.col("header_columns").isNull(), "no_header", F.lit("no header")),
        (F.size("unknown_columns") > 0, "unknown_column",
         F.concat(F.lit("unknown columns: "), F.array_join("unknown_columns", ", "))),
        (F.col("ragged_records") > 0, "ragged_record", ragged)]
    refused = F.coalesce(*(F.when(applies, F.struct(F.lit(cause).alias("cause"), reason.alias("reason")))
                           for applies, cause, reason in refusals))
    audit = audit.withColumn("_refused", F.when(~F.col("already_loaded"), refused))
    status = (F.when(F.col("already_loaded"), F.lit("skipped"))
              .when(F.col("_refused").isNotNull(), F.lit("rejected")).otherwise(F.lit("loaded")))
    return audit.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("source_path").alias("path"), "table_name",
        "landed_at", status.alias("status"),
        F.when(status == "loaded", F.col("record_count")).cast("int").alias("record_count"),
        F.col("_refused.reason").alias("reason"), F.col("_refused.cause").alias("cause"))


def load_times(loaded: DataFrame, after, run_time: dt.datetime) -> DataFrame:
    """One load time per loaded file: after everything already loaded, in the order in which the files landed.

    The base is the later of ``run_time`` and one second after ``after``; each
    file adds its rank in microseconds, so the copy that landed later wins in
    deduplication.  Files that landed together are ordered by name, byte by
    byte.  The window runs over file metadata only (one row per file).
    """
    base = run_time if after is None or after + dt.timedelta(seconds=1) < run_time \
        else after + dt.timedelta(seconds=1)
    rank = F.row_number().over(Window.orderBy("landed_at", "file_name")) - 1
    start = F.lit(base.isoformat(sep=" ")).cast("timestamp_ntz")
    return loaded.select("file_name", "path", "table_name", "record_count",
                         F.timestamp_add("MICROSECOND", rank, start).alias("loaded_at"))


def bind_records(tokens: DataFrame, loaded: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Records of loaded files of ``table`` as rows of its columns, bound by header name."""
    files = loaded.filter(F.col("table_name") == table).select("path", "file_name", "loaded_at")
    headers = (tokens.filter(F.col("kind") == "header")
               .select("path", F.transform("fields", lambda x: F.lower(x)).alias("_h")))
    positions = headers.select("path", *[F.array_position("_h", F.lit(c)).alias(f"_p_{c}") for c in columns])
    per_file = files.join(positions, "path")
    records = tokens.filter(F.col("kind") == "record").select("path", "fields")
    # One row per file: small beside the records, which so stay where they are.
    joined = records.join(F.broadcast(per_file), "path")
    values = [F.when(F.col(f"_p_{c}") > 0, F.element_at("fields", F.col(f"_p_{c}").cast("int")))
              .cast("string").alias(c) for c in columns]
    return joined.select(*values, "loaded_at", F.col("file_name").alias("source_file"))


def ledger_rows(loaded: DataFrame) -> DataFrame:
    """One ledger row per loaded file."""
    return loaded.select("file_name", "table_name", F.col("loaded_at").alias("processed_at"),
                         F.col("record_count").cast("int").alias("record_count"))
