"""Pages out of long ordered results, without sorting a whole result.

Rows are counted by ranges of the sort key first.  The counts tell which ranges
hold a page, however deep it lies, and only their rows are fetched and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _page_bounds() -> tuple[Column, Column]:
    """Positions, from 1, of the first and last row of the page that _page and _size ask for."""
    last = F.col("_page").cast("long") * F.col("_size")
    return last - F.col("_size") + 1, last


def with_rows_before(counts: DataFrame, within: list[str], order: list[Column]) -> DataFrame:
    """Add ``before``: the rows in earlier ranges of the same result; ``counts`` has n for each range."""
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def holding_page(ranges: DataFrame) -> DataFrame:
    """Ranges (n, before, _page, _size) that hold a row of the page."""
    first, last = _page_bounds()
    return ranges.filter((F.col("before") < last) & (F.col("before") + F.col("n") >= first))


def page_rows(rows: DataFrame, within: list[str], order: list[Column]) -> DataFrame:
    """Number the rows of fetched ranges from ``before`` on, as ``position``, and keep those of the page."""
    place = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", (F.col("before") + place).cast("long")).filter(F.col("position").between(*_page_bounds()))
