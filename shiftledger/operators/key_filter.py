"""A bitmap of keys that every task gets, to tell rows that surely have no partner in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IS_SET = "shiftright(cast(conv(hex(substring(_bits, _at div 8 + 1, 1)), 16, 10) as int), _at % 8) & 1 = 1"


def with_likely(rows: DataFrame, keys: DataFrame, key: str, bits: int) -> DataFrame:
    """Add ``_likely``: true for rows whose hash ``key`` is in ``keys`` and for a few others by chance.

    The bitmap has ``bits`` bits at most.  With more keys than bits nearly all rows are likely.
    """
    bit = F.pmod(key, F.lit(bits)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    placed = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).withColumn("_at", F.bitmap_bit_position(bit).cast("int"))
    return placed.join(F.broadcast(maps), "_bucket", "left") \
        .select(*rows.columns, F.coalesce(F.expr(_IS_SET), F.lit(False)).alias("_likely"))
