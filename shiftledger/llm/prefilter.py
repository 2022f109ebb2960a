"""Keep rows that surely have no partner out of the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.operators import key_filter

#: Size of the bitmap that is sent to all tasks, 8 MB at most.  With more keys than bits it lets nearly all rows pass.
FILTER_BITS = 1 << 26


def with_likely(rows: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Add ``_likely``: true for rows whose hash ``key`` is in ``keys`` and for a few others by chance."""
    return key_filter.with_likely(rows, keys, key, FILTER_BITS)


def likely(rows: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Rows whose hash ``key`` is in ``keys``, and a few others by chance; an exact join has to follow."""
    return with_likely(rows, keys, key).where("_likely").drop("_likely")
