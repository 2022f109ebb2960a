"""Keep one row per key by a total order.

``row_number() == 1`` over a key window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so every map task keeps only
its best row per key before rows are exchanged.  A key that holds a large share
of the rows therefore ships at most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a list of sort columns).

    Give a total order (for example load time, file name, then every other
    column) so that the kept row does not depend on partitioning.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def greatest_first(columns: list[str]) -> list[Column]:
    """Descending order on each column with NULL least (so NULL sorts last)."""
    return [F.col(c).desc_nulls_last() for c in columns]
