"""Incremental table maintenance as DataFrame plans.

Plain Parquet has no MERGE, so an upsert is expressed as an anti join of the
current table against the delta's keys, unioned with the delta.  Keys are
matched null-safely so that a NULL key value replaces its own row instead of
being duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.key_filter import with_likely

#: Bits of the bitmap of keys in joins of large tables: it takes 32 MB at most.
FILTER_BITS = 1 << 28


def _join_keys(target: DataFrame, keys_df: DataFrame, keys: list[str], how: str) -> DataFrame:
    k = keys_df.select(*keys).dropDuplicates()
    aliased = k.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    cond = reduce(lambda a, b: a & b, [target[c].eqNullSafe(aliased[f"_k_{c}"]) for c in keys])
    return target.join(aliased, cond, how)


def anti_join_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key (null-safely) is not in ``keys_df``."""
    return _join_keys(target, keys_df, keys, "left_anti")


def semi_join_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key (null-safely) is in ``keys_df``."""
    return _join_keys(target, keys_df, keys, "left_semi")


def _with_likely(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_likely``, false for rows of ``target`` whose key surely is not in ``keys_df``."""
    key = F.xxhash64(*[F.col(c).cast(target.schema[c].dataType) for c in keys])
    return with_likely(target.withColumn("_hash", key), keys_df.select(key.alias("_hash")), "_hash", FILTER_BITS).drop("_hash")


def anti_join_few(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`anti_join_keys` for a large ``target`` that loses few rows: only those that may go are shuffled.

    Both inputs are read twice, so they should be stored.
    """
    split = _with_likely(target, keys_df, keys)
    unsure = split.where("_likely").drop("_likely")
    return split.where("NOT _likely").drop("_likely").unionByName(anti_join_keys(unsure, keys_df, keys))


def semi_join_few(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`semi_join_keys` for a large ``target`` that keeps few rows: hardly any others are shuffled.

    ``keys_df`` is read twice, so it should be stored.
    """
    return semi_join_keys(_with_likely(target, keys_df, keys).where("_likely").drop("_likely"), keys_df, keys)


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``target`` whose key is in ``delta`` and insert the rest."""
    return anti_join_keys(target, delta, keys).unionByName(delta.select(*target.columns))


def without_outdated(delta: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``delta`` for whose key ``target`` has no row with a later load time, then file name."""
    order = ["loaded_at", "source_file"]
    old = target.select(*[F.col(c).alias(f"_k_{c}") for c in keys], F.struct(*order).alias("_k_order"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    return delta.join(old, same & (F.col("_k_order") > F.struct(*order)), "left_anti")


def rows_after_cursor(source: DataFrame, cursor, column: str = "loaded_at") -> DataFrame:
    """Rows strictly newer than ``cursor``; all rows when there is no cursor.

    The cursor is a literal, so the comparison is pushed into the Parquet scan.
    """
    if cursor is None:
        return source
    return source.filter(F.col(column) > ntz_literal(cursor))


def ntz_literal(value):
    """A timestamp_ntz literal from a datetime or ISO text, independent of time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
