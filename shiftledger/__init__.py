"""shiftledger: a workforce attendance warehouse built on PySpark.

Raw employee and timesheet extracts are loaded file by file, typed and
deduplicated into staging tables, modelled into an employee dimension, a
calendar and a daily attendance fact, checked by data-quality rules and served
through batch lookups, reports and batch employee edits.  Every job is a
DataFrame plan; storage is plain Parquet with versioned, atomic publishes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
