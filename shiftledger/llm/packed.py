"""Packed exchange: hashes of many texts dealt by hash to partitions, thousands to a row.

A shuffle of one row per word window would cost several times the text itself.
Here each task packs the hashes of a slice of texts into one row per target
partition: the hashes, and the keys of the texts they belong to, run by run.
What meets in a partition is bounded by the number of partitions, since a
sender names a hash once however many of its texts share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DEALT = "part int, direct boolean, sizes binary, keys binary, ranks binary, hashes binary"


def partitions(spark: SparkSession) -> int:
    """As many partitions as the session gives any shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def meet(dealt: DataFrame, parts: int) -> DataFrame:
    """Bring the rows of each target partition together."""
    return dealt.repartitionById(parts, "part")


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts, and the end."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def deal(hashes: np.ndarray, keys: np.ndarray, ranks: np.ndarray, parts: int,
         direct: bool = False) -> pa.RecordBatch:
    """Pack hashes with the key and rank of their text, a row per target partition.

    ``direct`` rows need no partner; they are dealt by key and pass through.
    """
    spread = keys.view(np.uint64) if direct else hashes.astype(np.uint64) >> np.uint64(20)
    part = (spread % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    order = np.lexsort((keys, part)) if direct else np.argsort(part, kind="stable")
    part, hashes, keys, ranks = part[order], hashes[order], keys[order], ranks[order]
    columns: list[list] = [[], [], [], [], [], []]
    cuts = runs(part)
    for a, b in zip(cuts[:-1], cuts[1:]):
        of_key = np.union1d(runs(keys[a:b]), runs(ranks[a:b]))
        values = (int(part[a]), direct, np.diff(of_key).astype(np.uint32).tobytes(),
                  keys[a:b][of_key[:-1]].tobytes(), ranks[a:b][of_key[:-1]].tobytes(), hashes[a:b].tobytes())
        for column, value in zip(columns, values):
            column.append(value)
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                           names=["part", "direct", "sizes", "keys", "ranks", "hashes"])


def short(dealt: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the low half of each hash.

    The target partition adds to these 32 bits, so chance hits stay rare at any size.
    """
    at = dealt.schema.get_field_index("hashes")
    halves = [np.frombuffer(x, np.uint64).astype(np.uint32).tobytes() for x in dealt.column(at).to_pylist()]
    return dealt.set_column(at, "hashes", pa.array(halves, pa.binary()))


def gather(batches: Iterator[pa.RecordBatch], kind: type) -> tuple[dict, dict]:
    """Unpack all rows of a partition: those that seek partners, and the direct ones."""
    found = {False: [], True: []}
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.frombuffer(row["sizes"], np.uint32)
            found[row["direct"]].append((
                np.frombuffer(row["hashes"], kind), np.repeat(np.frombuffer(row["keys"], np.int64), sizes),
                np.repeat(np.frombuffer(row["ranks"], np.int64), sizes)))
    empty = (np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return tuple(
        dict(zip(("hashes", "keys", "ranks"), (np.concatenate(x) for x in zip(*(found[d] or [empty])))))
        for d in (False, True))


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """An Arrow binary array whose items are the bytes of ``values`` between neighbouring cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def answer(found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Pack hashes to send back to the texts they belong to, given as (keys, hashes)."""
    keys, hashes = (np.concatenate(x) for x in zip(*found))
    return deal(hashes, keys, np.zeros(len(keys), np.int64), parts, direct=True)


def answers(dealt: DataFrame, parts: int, kind: type) -> DataFrame:
    """All hashes sent back to each text: a row (row_key, marks) for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, direct = gather(batches, kind)
        order = np.argsort(direct["keys"], kind="stable")
        keys, hashes = direct["keys"][order], direct["hashes"][order]
        cuts = runs(keys)
        for a in range(0, len(cuts) - 1, 10_000):
            some = cuts[a:a + 10_001]
            yield pa.record_batch([pa.array(keys[some[:-1]]), binaries(hashes[some[0]:some[-1]], some - some[0])],
                                  names=["row_key", "marks"])

    return meet(dealt, parts).mapInArrow(run, "row_key long, marks binary")


def flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of packed hashes, and the row that each belongs to."""
    packs = [x or b"" for x in column.to_pylist()]
    sizes = [len(x) // np.dtype(kind).itemsize for x in packs]
    return np.frombuffer(b"".join(packs), kind), np.repeat(np.arange(len(packs)), sizes)
