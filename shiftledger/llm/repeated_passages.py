"""Removal of passages that an earlier document already has.

A window is ``window`` consecutive words of one document.  Every word that a
window covers is removed if the same word sequence also starts in a document
with a smaller id.  Windows are judged on the input, so what is removed from
one document does not depend on what is removed from another.

Few windows are shared, so hashing all of them would mostly be waste.  Short
anchors are hashed first, and only at places whose remainder modulo a period
lies in a difference cover: for any two places of an equal passage there is one
shift, below the period, that brings both onto the cover.  Each equal window
therefore has an anchor in common at the same distance from its start.  Only
windows around anchors found in two texts are then hashed in full.

Null or blank texts have no words.  A document without an id counts as the
last one.  Rows equal in id and text count as one document.  Further columns
are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import packed
from shiftledger.llm.words import SPACED, Words, slices, split_words, whole_windows, window_hashes
from shiftledger.sources.tables import read_table

#: Difference covers by period: every remainder is the difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9)}
_LAST = (1 << 63) - 1


def _anchors(words: Words, size: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and short hashes of the anchors at covered places."""
    at = whole_windows(words, size)
    at = at[np.isin(words.place_in_row()[at] % period, COVERS[period])]
    return at, window_hashes(words.hashes, size)[at]


def _shared_in_slice(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries lie in several rows of this slice, and one entry for each distinct hash."""
    order = np.argsort(hashes, kind="stable")
    cuts = packed.runs(hashes[order])
    first, last = rows[order][cuts[:-1]], rows[order][cuts[1:] - 1]
    shared = np.zeros(len(hashes), bool)
    shared[order] = np.repeat(first != last, np.diff(cuts))
    return shared, np.sort(order[cuts[:-1]])


def _deal_anchors(size: int, period: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                at, hashes = _anchors(words, size, period)
                rows = words.row_of_word()[at]
                keys = np.asarray(part.column("row_key"))
                shared, single = _shared_in_slice(hashes, rows)
                none = np.zeros(len(at), np.int64)
                yield packed.short(packed.deal(hashes[single], keys[rows[single]], none[single], parts))
                yield packed.short(packed.deal(hashes[shared], keys[rows[shared]], none[shared], parts,
                                               direct=True))

    return run


def _meet_anchors(parts: int):
    """Tell each text which of its anchors another text has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek, direct = packed.gather(batches, np.uint32)
        order = np.argsort(seek["hashes"], kind="stable")
        cuts = packed.runs(seek["hashes"][order])
        found = order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]
        yield packed.answer([(seek["keys"][found], seek["hashes"][found]), (direct["keys"], direct["hashes"])], parts)

    return run


def _deal_windows(window: int, size: int, period: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                at, hashes = _anchors(words, size, period)
                marks, row_of_mark = packed.flat(part.column("marks"), np.uint32)
                place = np.uint64(32)
                of_row = words.row_of_word()[at].astype(np.uint64) << place
                known = np.isin(of_row | (hashes & np.uint64(0xFFFFFFFF)),
                                (row_of_mark.astype(np.uint64) << place) | marks)
                # A window holds the anchor at p if it starts between p - (window - size) and p.
                near = np.zeros(len(words.starts) + 1, np.int64)
                first = np.maximum(at[known] - (window - size), words.rows[words.row_of_word()[at[known]]])
                np.add.at(near, first, 1)
                np.add.at(near, at[known] + 1, -1)
                starts = whole_windows(words, window)
                starts = starts[np.cumsum(near)[starts] > 0]
                hashes = window_hashes(words.hashes, window)[starts]
                rows = words.row_of_word()[starts]
                keys, ranks = np.asarray(part.column("row_key"))[rows], np.asarray(part.column("rank"))[rows]
                later = _later(hashes, ranks)
                yield packed.deal(hashes[~later], keys[~later], ranks[~later], parts)
                yield packed.deal(hashes[later], keys[later], ranks[later], parts, direct=True)

    return run


def _later(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which entries have a smaller rank elsewhere under the same hash."""
    order = np.lexsort((ranks, hashes))
    cuts = packed.runs(hashes[order])
    out = np.zeros(len(hashes), bool)
    out[order] = ranks[order] > np.repeat(ranks[order][cuts[:-1]], np.diff(cuts))
    return out


def _meet_windows(parts: int):
    """Tell each text which of its windows start in an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek, direct = packed.gather(batches, np.uint64)
        later = _later(seek["hashes"], seek["ranks"])
        yield packed.answer([(seek["keys"][later], seek["hashes"][later]), (direct["keys"], direct["hashes"])], parts)

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                marks, row_of_mark = packed.flat(part.column("marks"), np.uint64)
                touched = np.zeros(len(part), bool)
                touched[row_of_mark] = True
                starts = whole_windows(words, window)
                starts = starts[touched[words.row_of_word()[starts]]]
                hashes, rows = window_hashes(words.hashes, window)[starts], words.row_of_word()[starts]
                gone = starts[_pairs_in(rows, hashes, row_of_mark, marks)]
                cover = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(cover, gone, 1)
                np.add.at(cover, gone + window, -1)
                removed = np.cumsum(cover)[:-1] > 0
                data = words.data.copy()
                blank = np.zeros(len(data) + 1, np.int64)
                blank[words.starts[removed]] += 1
                np.add.at(blank, words.ends[removed], -1)
                data[np.cumsum(blank)[:-1] > 0] = 0x20
                sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(part.column("text")), 0), dtype=np.int64)
                ends = np.cumsum(sizes)
                kept = [b" ".join(data[a:b].tobytes().split()) for a, b in zip(ends - sizes, ends)]
                lost = np.concatenate([[0], np.cumsum(removed)])[words.rows]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(np.diff(lost), pa.int64()),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def _pairs_in(rows: np.ndarray, hashes: np.ndarray, of_rows: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which (row, hash) pairs are among the other pairs."""
    every = np.concatenate([among, hashes])
    row = np.concatenate([of_rows, rows])
    own = np.repeat([0, 1], [len(among), len(hashes)])
    order = np.lexsort((own, every, row))
    new = np.ones(len(every), bool)
    new[1:] = (every[order][1:] != every[order][:-1]) | (row[order][1:] != row[order][:-1])
    group = np.cumsum(new) - 1
    out = np.zeros(len(every), bool)
    out[order] = (own[order][new] == 0)[group]
    return out[len(among):]


def remove_repeats(docs: DataFrame, window: int = 13, period: int = 7) -> DataFrame:
    """Cut every passage of ``window`` words or more that an earlier document has.

    Returns doc_id, n_words, n_removed, and the kept words joined by one space as text.
    """
    parts = packed.partitions(docs.sparkSession)
    size = window - period + 1
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("rank"),
        F.col("text").cast("binary").alias("text"))

    anchors = packed.meet(texts.select("row_key", "text").mapInArrow(_deal_anchors(size, period, parts), packed.DEALT), parts)
    shared = packed.answers(anchors.mapInArrow(_meet_anchors(parts), packed.DEALT), parts, np.uint32)
    near = texts.join(shared, "row_key", "left").where("marks is not null")
    windows = packed.meet(near.mapInArrow(_deal_windows(window, size, period, parts), packed.DEALT), parts)
    repeated = packed.answers(windows.mapInArrow(_meet_windows(parts), packed.DEALT), parts, np.uint64)
    cut = texts.join(repeated, "row_key", "left").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept binary")
    return cut.withColumn("text", F.col("kept").cast("string")).drop("kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
