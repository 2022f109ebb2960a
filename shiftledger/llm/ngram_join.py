"""Similarity join of documents on word n-grams, and the groups of near copies it makes.

A document's set holds its distinct runs of ``size`` words (between ASCII white
space, A-Z in lower case); a text of fewer words is one run.  Two documents link
if their sets' Jaccard similarity reaches ``percent``.  No link is lost:

1. Equal sets are one node from here on, however many documents share it.
2. Every set learns how many of its n-grams any other set has.  With fewer than
   ``percent`` of them it can have no partner and drops out, as most do.
3. The n-grams of the rest are put in one order, rare ones first.  Two sets that
   link must share an n-gram within the first few of each, so only those are
   exchanged.  What shares one falls into one rough group.
4. Within a rough group each set searches the others by T-occurrence: a
   partner must appear in at least T of the inverted lists of its n-grams.
   The short lists are merged and counted; what can still reach T is looked up
   in the long lists by binary search (DivideSkip).  A group too large for one
   task is cut into blocks, and each pair of blocks is searched in a task.

Null and blank texts have empty sets and link with nothing.  Documents without
an id take part and count as last.  Repeated rows are copies of each other.
Further columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import packed
from shiftledger.llm.graph import components, local_roots, staged
from shiftledger.llm.prefilter import likely
from shiftledger.llm.words import SPACED_LOWER, Words, slices, split_words, whole_windows, window_hashes
from shiftledger.sources.tables import read_table

#: Counters that tell common n-grams from rare ones: 1 MB for any corpus.
COUNTERS = 1 << 18
_CHUNKS = 64
#: N-grams that one task searches at once.
BLOCK = 2_000_000
_LAST = (1 << 63) - 1
#: Sides of sets that are compared with all others of their task: a whole group, or one block of a group.
WHOLE, WITHIN = -1, -2


def _grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of each row, and where each row's begin."""
    counts = words.counts()
    hashes = window_hashes(words.hashes, size)[whole_windows(words, size)]
    amounts = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    at = np.concatenate([[0], np.cumsum(amounts)])
    single = [window_hashes(words.hashes[words.rows[r]:words.rows[r + 1]], int(counts[r]))[0] for r in short]
    amounts[short] = 1
    return np.insert(hashes, at[short], np.array(single, np.uint64)), np.concatenate([[0], np.cumsum(amounts)])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 18)).astype(np.int64)


def _count(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_counter(_grams(split_words(part.column("text"), SPACED_LOWER), size)[0]),
                                     minlength=COUNTERS)
        yield pa.record_batch([pa.array(range(_CHUNKS), pa.int32()),
                               pa.array([x.astype(np.uint32).tobytes() for x in np.split(total, _CHUNKS)])],
                              names=["chunk", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                          names=["chunk", "counts"])


def commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams under each counter are: 0 to 63, in steps of a quarter power of two above the mean."""
    made = "chunk int, counts binary"
    chunks = texts.select("text").mapInArrow(_count(size), made).repartitionById(_CHUNKS, "chunk").mapInArrow(_add_up, made)
    total = np.ones(COUNTERS)
    width = COUNTERS // _CHUNKS
    for chunk, counts in chunks.collect():
        total[chunk * width:(chunk + 1) * width] += np.frombuffer(counts, np.int64)
    return np.clip(4 * np.log2(total / total.mean()), 0, 63).astype(np.uint64)


def _sets(words: Words, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct n-grams in the common order, and where each row's begin."""
    hashes, at = _grams(words, size)
    hashes = (common[_counter(hashes)] << np.uint64(58)) | (hashes >> np.uint64(6))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at[:-1][at[:-1] < at[1:]]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[at]


def _set_ids(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for empty ones."""
    spread = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    spread = (spread ^ (spread >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(spread, dtype=np.uint64)])
    return (sums[at[1:]] - sums[at[:-1]]).view(np.int64)


def _describe(size: int, shared):
    """Set and size of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = _sets(split_words(part.column("text"), SPACED_LOWER), size, shared.value)
                yield pa.record_batch([part.column("row_key"), part.column("rank"), pa.array(_set_ids(grams, at)),
                                       pa.array(np.diff(at), pa.int64())], names=["row_key", "rank", "set_id", "n_shingles"])

    return run


def _single(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, where each group begins, and the first of each group."""
    order = np.argsort(hashes, kind="stable")
    cuts = packed.runs(hashes[order])
    return order, cuts, order[cuts[:-1]]


def _deal_grams(size: int, parts: int, shared):
    """Send each n-gram of a slice once; those in several of its sets are counted at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = _sets(split_words(part.column("text"), SPACED_LOWER), size, shared.value)
                ids = _set_ids(grams, at)
                first = np.zeros(len(ids), bool)
                first[np.unique(ids, return_index=True)[1]] = True
                chosen = np.repeat(first, np.diff(at))
                grams, owners = grams[chosen], np.repeat(ids, np.diff(at))[chosen]
                order, cuts, single = _single(grams)
                often = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
                sets, counts = np.unique(owners[order[often]], return_counts=True)
                owners[order[often]] = 0  # known already: needs no answer
                single = np.sort(single)
                yield packed.short(packed.deal(grams[single], owners[single], np.zeros(len(single), np.int64), parts))
                yield packed.deal(counts.astype(np.uint32), sets, np.zeros(len(sets), np.int64), parts, direct=True)

    return run


def _meet_grams(parts: int):
    """Tell each set how many of its n-grams another set has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek, direct = packed.gather(batches, np.uint32)
        order = np.lexsort((seek["keys"], seek["hashes"]))
        hashes, keys = seek["hashes"][order], seek["keys"][order]
        cuts = packed.runs(hashes)
        found = np.repeat(keys[cuts[:-1]] != keys[cuts[1:] - 1], np.diff(cuts)) if len(keys) else np.zeros(0, bool)
        found[1:] &= (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
        sets, counts = np.unique(keys[found & (keys != 0)], return_counts=True)
        yield packed.answer([(sets, counts.astype(np.uint32)), (direct["keys"], direct["hashes"])], parts)

    return run


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _, direct = packed.gather(batches, np.uint32)
    sets, at = np.unique(direct["keys"], return_inverse=True)
    yield pa.record_batch([pa.array(sets), pa.array(np.bincount(at, direct["hashes"], len(sets)).astype(np.int64))],
                          names=["set_id", "known"])


def _deal_prefixes(size: int, percent: int, parts: int, shared):
    """Send the first n-grams of each set; sets of a slice that share one are linked at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = _sets(split_words(part.column("text"), SPACED_LOWER), size, shared.value)
                ids, sizes = _set_ids(grams, at), np.diff(at)
                few = sizes - (percent * sizes + 99) // 100 + 1
                rows = np.repeat(np.arange(len(ids)), few)
                hashes = grams[at[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(few) - few, few)]
                owners = ids[rows]
                order, cuts, single = _single(hashes)
                first = np.repeat(owners[single], np.diff(cuts))
                single = np.sort(single)
                yield packed.short(packed.deal(hashes[single], owners[single], np.zeros(len(single), np.int64), parts))
                other = owners[order] != first
                nodes, roots = local_roots(owners[order][other], first[other])
                yield packed.deal(roots.view(np.uint64), nodes, np.zeros(len(nodes), np.int64), parts, direct=True)

    return run


def _meet_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set to the first one that shares an n-gram with it, once per partition."""
    halves, whole = [], []
    for batch in batches:
        for direct, into in ((False, halves), (True, whole)):
            into.append(batch.filter(pa.compute.equal(batch.column("direct"), direct)))
    seek, _ = packed.gather(halves, np.uint32)
    _, direct = packed.gather(whole, np.int64)
    order = np.argsort(seek["hashes"], kind="stable")
    cuts = packed.runs(seek["hashes"][order])
    keys = seek["keys"][order]
    first = np.repeat(keys[cuts[:-1]], np.diff(cuts))
    other = first != keys
    a, b = local_roots(np.concatenate([keys[other], direct["keys"]]), np.concatenate([first[other], direct["hashes"]]))
    yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def search(grams: np.ndarray, at: np.ndarray, percent: int, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """T-occurrence search of each set among those no larger: yields (set, its partners).

    ``grams`` are the sets one after another, each sorted; ``at`` tells where they
    begin.  Sets with equal non-negative ``sides`` are not compared.
    """
    sizes = np.diff(at)
    by_size = np.argsort(sizes, kind="stable")
    place = np.empty(len(sizes), np.int64)
    place[by_size] = np.arange(len(sizes))
    owner = np.repeat(place, sizes)
    order = np.lexsort((owner, grams))
    lists = owner[order]
    starts = packed.runs(grams[order])
    number = np.empty(len(grams), np.int64)
    number[order] = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    sorted_sizes = sizes[by_size]
    for query in range(1, len(sizes)):
        row = by_size[query]
        size = sizes[row]
        least = (percent * size + 99) // 100
        first = np.searchsorted(sorted_sizes, least)
        if first >= query or not size:
            continue
        own = number[at[row]:at[row + 1]]
        begins, lengths = starts[own], starts[own + 1] - starts[own]
        own_order = np.argsort(lengths, kind="stable")
        longest = int(lengths[own_order[-1]])
        if longest == 1:
            continue
        skipped = min(least - 1, int(least / (0.01 * np.log2(longest) + 1)))
        short = own_order[:size - skipped]
        short = short[lengths[short] > 1]
        amounts = lengths[short]
        merged = lists[np.repeat(begins[short] - np.cumsum(amounts) + amounts, amounts) + np.arange(amounts.sum())]
        merged = merged[(merged >= first) & (merged < query)]
        partners, shared = np.unique(merged, return_counts=True)
        keep = shared >= least - skipped
        partners, shared = partners[keep], shared[keep]
        if sides[row] >= 0:
            other = sides[by_size[partners]] != sides[row]
            partners, shared = partners[other], shared[other]
        for left, k in zip(range(skipped, 0, -1), own_order[size - skipped:]):
            if not len(partners):
                break
            long = lists[begins[k]:begins[k] + lengths[k]]
            spot = np.minimum(np.searchsorted(long, partners), len(long) - 1)
            shared = shared + (long[spot] == partners)
            keep = shared + left - 1 >= least
            if not keep.all():
                partners, shared = partners[keep], shared[keep]
        union = size + sorted_sizes[partners] - shared
        partners = partners[100 * shared >= percent * union]
        if len(partners):
            yield row, by_size[partners]


def _search_groups(size: int, percent: int, shared):
    """Search whole tasks (rows of equal task and sides, in order), many small ones at once.

    Tasks of a group cut into blocks share sets, so a search holds one of them at most.
    """
    def found(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, copies, sides, sizes, grams = (np.concatenate(x) for x in zip(*held))
        at = np.concatenate([[0], np.cumsum(sizes)])
        links = np.zeros(len(ids), np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, partners in search(grams, at, percent, sides):
            links[row] += copies[partners].sum()
            np.add.at(links, partners, copies[row])
            a.append(np.full(len(partners), ids[row]))
            b.append(ids[partners])
        nodes, roots = local_roots(np.concatenate(a), np.concatenate(b))
        linked = np.searchsorted(nodes, ids[links > 0])
        return pa.record_batch([pa.array(ids[links > 0]), pa.array(roots[linked]), pa.array(links[links > 0])],
                               names=["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount, last = [], 0, None
        for batch in batches:
            for part in slices(batch, "text"):
                task, side = np.asarray(part.column("task")), np.asarray(part.column("side"))
                cuts = packed.runs(task)
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if held and task[a] != last and (amount >= BLOCK // 4 or side[a] != WHOLE):
                        yield found(held)
                        held, amount = [], 0
                    last = task[a]
                    some = part.slice(a, b - a)
                    grams, at = _sets(split_words(some.column("text"), SPACED_LOWER), size, shared.value)
                    held.append((*(np.asarray(some.column(c)) for c in ("set_id", "copies", "side")), np.diff(at), grams))
                    amount += len(grams)
        if held:
            yield found(held)

    return run


def _id(rank: Column) -> Column:
    return F.when(rank != _LAST, rank)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` similarity on word n-grams.

    Returns a row per document: row_key (hash of id and text), doc_id, n_shingles,
    component_id (smallest doc_id reachable by links), n_links (documents it links
    with), first (true for one distinct document of each group).
    """
    spark = docs.sparkSession
    parts = packed.partitions(spark)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("doc_id", F.lit(_LAST)).alias("rank"),
                        F.col("text").cast("binary").alias("text"))
    shared = spark.sparkContext.broadcast(commonness(texts, size))
    rows = staged(texts.mapInArrow(_describe(size, shared), "row_key long, rank long, set_id long, n_shingles long"), "sizes")
    sets = staged(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("rank", "row_key")).alias("first"), F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles")), "sets")

    dealt = packed.meet(texts.select("text").mapInArrow(_deal_grams(size, parts, shared), packed.DEALT), parts)
    known = packed.meet(dealt.mapInArrow(_meet_grams(parts), packed.DEALT), parts) \
        .mapInArrow(_sum_up, "set_id long, known long")
    able = staged(sets.join(known, "set_id").where(100 * F.col("known") >= percent * F.col("n_shingles"))
                  .select("set_id", "copies", "n_shingles", F.col("first.row_key").alias("row_key")), "able")
    able = staged(likely(texts.select("row_key", "text"), able).join(able, "row_key").dropDuplicates(["row_key"]), "able-texts")

    rough = components(staged(packed.meet(
        able.select("text").mapInArrow(_deal_prefixes(size, percent, parts, shared), packed.DEALT), parts)
        .mapInArrow(_meet_prefixes, "a long, b long"), "rough")).withColumnRenamed("node", "set_id")
    large = staged(able.select("set_id", "n_shingles").join(rough, "set_id").groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "large")
    near = able.join(rough.join(large, "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), "set_id")
    block = F.pmod("set_id", "blocks").cast("int")
    turns = near.select("text", "set_id", "copies", "root", "blocks", block.alias("block"),
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # Sets of two blocks are only compared across; a block's search within itself has no sides.
    tasks = turns.select(
        "text", "set_id", "copies", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        F.when(F.col("block") != F.col("other"), F.col("block"))
        .when(F.col("blocks") > 1, WITHIN).otherwise(WHOLE).alias("side"))
    searched = tasks.repartition(parts, "task").sortWithinPartitions("task") \
        .mapInArrow(_search_groups(size, percent, shared), "a long, b long, links long")
    links = staged(searched, "links")
    roots = components(links.select("a", "b")).withColumnRenamed("node", "set_id")

    grouped = staged(sets.join(roots, "set_id", "left").join(
        links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links")), "set_id", "left")
        .select("set_id", "first", "copies", F.coalesce("root", "set_id").alias("root"),
                F.coalesce("links", F.lit(0)).alias("links")), "grouped")
    heads = staged(grouped.groupBy("root").agg(F.min("first").alias("head")), "heads")
    labels = staged(grouped.join(heads, "root").select(
        "set_id", "head", (F.col("links") + F.col("copies") - 1).alias("n_links")), "labels")
    full = rows.join(labels, "set_id", "left")
    return full.select(
        "row_key", _id(F.col("rank")).alias("doc_id"), "n_shingles",
        _id(F.coalesce("head.rank", "rank")).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("head.row_key") == F.col("row_key"), F.lit(True)).alias("first"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id; repeated rows become one."""
    keep = near_duplicates(docs, size, percent).where("first").select("row_key").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(keep, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: size of its set of four-word runs, the group of near copies it is in, and its links."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), size=4, percent=85) \
        .select("doc_id", "n_shingles", "component_id", "n_links")
