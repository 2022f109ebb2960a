"""Hard negatives for contrastive training: rows of another label that are almost as close as a positive.

For each anchor, the rows of its label with the greatest inner products are its
positives.  For each positive, the hard negatives are the closest rows of
another label whose inner product is within a window below the positive's.

Both searches are exact.  A tree of split points (``split_tree``) is fitted on
a bounded sample; all rows are dealt to its leaves, and a large leaf to several
shares, so no task holds more than one share.  Queries go to the leaves that the
tree cannot rule out and are compared with every row there.  The sampled rows
are rows of the table too, so the k-th best of them narrows each search before it starts.

Rows without a label or with an unusable vector take no part (``vectors.usable``).
Of rows with the same id, the one with the smallest label, then vector, counts.
Equal products are ordered by id.  An empty table, or a single label, gives no rows.
Products are exact for whole numbers as long as they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.graph import staged
from shiftledger.llm.split_tree import Tree, grow, leaves, ranges, within_reach
from shiftledger.llm.vectors import matrix, usable

#: Rows that the split points are chosen from, and that narrow the searches.
SAMPLE = 4096
#: Rows of a leaf and of a share, as estimated from the sample.
LEAF, SHARE = 4096, 65_536
_CELLS = 1 << 21  # products worked out at a time

ROW = "leaf int, share int, query boolean, id long, label long, vector array<double>, low array<double>, high array<double>"


@dataclass
class Index:
    rows: DataFrame  # leaf, share, id, label, vector
    tree: Tree
    shares: np.ndarray  # of each leaf
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def build_index(rows: DataFrame) -> Index:
    """Deal rows (id, label, vector) to the leaves of a tree and measure its ranges over all of them."""
    rows = staged(rows, "vectors")
    total = rows.count()
    some = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    ids, labels = (some.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
    vectors = matrix(some.column("vector").combine_chunks())
    scale = max(1, total) / max(1, len(ids))
    tree = grow(vectors, max(4, int(LEAF / scale)))
    shares = np.maximum(1, np.ceil(np.array(tree.sizes) * scale / SHARE)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves(tree, matrix(batch.column("vector")))
            share = batch.column("spread").to_numpy() % shares[leaf]
            yield pa.record_batch([pa.array(leaf, pa.int32()), pa.array(share, pa.int32()),
                                   *(batch.column(c) for c in ("id", "label", "vector"))],
                                  names=["leaf", "share", "id", "label", "vector"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(ranges(tree, matrix(batch.column("vector")))):
                yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["node", "way", "point", "low", "high"])

    dealt = staged(rows.withColumn("spread", F.xxhash64("id").bitwiseAND(0x7FFFFFFF)).mapInArrow(
        deal, "leaf int, share int, id long, label long, vector array<double>"), "leaves")
    measured = dealt.select("vector").mapInArrow(measure, "node long, way long, point long, low double, high double")
    for r in measured.groupBy("node", "way", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        node = tree.nodes[r.node]
        if r.point < 0:
            node.short[r.way], node.long[r.way] = r.low, r.high
        else:
            node.near[r.point, r.way], node.far[r.point, r.way] = r.low, r.high
    return Index(dealt, tree, shares, ids, labels, vectors)


def _fits(label: np.ndarray, of: np.ndarray, ids: np.ndarray, other: np.ndarray, same: bool) -> np.ndarray:
    """Which rows (columns) may answer which queries (rows)."""
    return (label[:, None] == other) & (ids[:, None] != of) if same else label[:, None] != other


def closest(index: Index, queries: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` rows with the greatest products in each window of each query: (id, place, rank, found, score).

    ``queries`` has id, label, vector and the windows' bounds low and high, two arrays of one length.
    ``same`` tells whether rows of the query's label or of all others are sought.
    """
    tree, shares, sample = index.tree, index.shares, (index.ids, index.labels, index.vectors)

    def narrow(ids: np.ndarray, label: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Raise each lower bound to the last place that sampled rows alone would give."""
        step = max(1, _CELLS // max(1, len(sample[0])))
        for a in range(0, len(x) if len(sample[0]) >= most else 0, step):
            part = slice(a, a + step)
            scores = np.where(_fits(label[part], sample[0], ids[part], sample[1], same), x[part] @ sample[2].T, -np.inf)
            for w in range(low.shape[1]):
                inside = np.where((scores >= low[part, w, None]) & (scores <= high[part, w, None]), scores, -np.inf)
                low[part, w] = np.maximum(low[part, w], np.partition(inside, -most, axis=1)[:, -most])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, len(whole), 1000):
                batch = whole.slice(a, 1000)
                ids, label = (batch.column(c).to_numpy() for c in ("id", "label"))
                x, low, high = (matrix(batch.column(c)) for c in ("vector", "low", "high"))
                narrow(ids, label, x, low, high)
                query, leaf = within_reach(tree, x, low.min(axis=1), high.max(axis=1))
                times = shares[leaf]
                share = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, leaf = np.repeat(query, times), np.repeat(leaf, times)
                for b in range(0, len(query), 10_000):
                    at = query[b:b + 10_000]
                    yield pa.record_batch([
                        pa.array(leaf[b:b + 10_000], pa.int32()), pa.array(share[b:b + 10_000], pa.int32()),
                        pa.array(np.ones(len(at), bool)), pa.array(ids[at]), pa.array(label[at]),
                        *(pa.array(list(v[at]), pa.list_(pa.float64())) for v in (x, low, high))],
                        names=["leaf", "share", "query", "id", "label", "vector", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "share", "query")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b == a:
                    continue
                part, now = batch.slice(a, b - a), tuple(keys[:2, a])
                if now != key:
                    key, held = now, []
                values = [*(part.column(c).to_numpy() for c in ("id", "label")), matrix(part.column("vector"))]
                if not keys[2, a]:
                    held.append(values)
                elif held:
                    held = [[np.concatenate(x) for x in zip(*held)]]
                    yield from answers(*held[0], *values, matrix(part.column("low")), matrix(part.column("high")))

    def answers(of: np.ndarray, other: np.ndarray, rows: np.ndarray, ids: np.ndarray, label: np.ndarray,
                x: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
        step = max(1, _CELLS // len(of))
        for a in range(0, len(ids), step):
            part = slice(a, a + step)
            scores = x[part] @ rows.T
            fits = _fits(label[part], of, ids[part], other, same)
            for w in range(low.shape[1]):
                query, row = np.nonzero(fits & (scores >= low[part, w, None]) & (scores <= high[part, w, None]))
                score = scores[query, row]
                order = np.lexsort((of[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < most
                yield pa.record_batch([
                    pa.array(ids[part][query[first]]), pa.array(np.full(first.sum(), w, np.int32)),
                    pa.array(of[row[first]]), pa.array(score[first])], names=["id", "place", "found", "score"])

    sent = queries.select("id", "label", "vector", "low", "high").mapInArrow(send, ROW)
    none = F.lit(None).cast("array<double>")
    rows = index.rows.select("leaf", "share", F.lit(False).alias("query"), "id", "label", "vector",
                             none.alias("low"), none.alias("high"))
    met = rows.union(sent).repartition("leaf", "share").sortWithinPartitions("leaf", "share", "query")
    found = met.mapInArrow(compare, "id long, place int, found long, score double")
    rank = F.row_number().over(Window.partitionBy("id", "place").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Mine rows (vec_id, label, vector): (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on vec_id.  A negative's score is from ``least_percent`` of the positive's up to all of it.
    """
    known = rows.where("label IS NOT NULL AND vec_id IS NOT NULL") \
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    once = usable(known).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    index = build_index(once.select(F.col("vec_id").alias("id"), "first.label", "first.vector"))
    anchors = index.rows.withColumn("vec_id", F.col("id")).where(is_anchor).select("id", "label", "vector")
    unbounded = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    close = staged(closest(index, unbounded, True, positives).select("id", "rank", "found", "score"), "positives")
    windows = close.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("of"))
    # Queries of one exchange share a number of windows; those beyond an anchor's positives are empty.
    scores = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.get("of", k - 1)["score"])
    bounded = anchors.join(windows, "id").withColumns({
        "low": F.transform(scores, lambda s: F.coalesce(s * least_percent / 100, F.lit(float("inf")))),
        "high": F.transform(scores, lambda s: F.coalesce(s, F.lit(float("-inf"))))})
    found = closest(index, bounded, False, negatives).withColumnsRenamed({"found": "negative_id", "score": "negative_score"})
    of = close.select("id", (F.col("rank") - 1).alias("place"), F.col("found").alias("positive_id"),
                      F.col("score").alias("positive_score"))
    return found.join(of, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
