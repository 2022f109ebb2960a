"""Readers for the warehouse's input tables, stored as Parquet in one folder.

Each reader names only the columns it needs so that Catalyst prunes the
Parquet scan, and filters placed after it are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the warehouse, each a Parquet file or folder under one root.
EMPLOYEE_FEED = "employee_feed"
PUNCH_FEED = "punch_feed"
LANDED_FILES = "landed_files"
LOAD_LEDGER = "load_ledger"
EMPLOYEE_EDITS = "employee_edits"
LOOKUP_REQUESTS = "lookup_requests"
SHIFT_ROSTER = "shift_roster"
BUNDLED_FILES = "bundled_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table; ``columns`` limits the scan to those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
