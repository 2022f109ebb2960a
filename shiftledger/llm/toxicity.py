"""Toxic passages as maximum-scoring segments of word log-odds.

Labelled texts give each word its log-odds of toxic against other text, under a
Dirichlet prior.  A word counts once for each different word before it, so that
copies of one text don't make its words look toxic.  Words whose log-odds are
surely high form the lexicon; every other word costs a little.  One pass over
a text finds all maximal segments: passages whose score no longer or shorter
passage beats.

How high a score is depends on the length of the text.  By extreme-value
statistics a text of n harmless words has a segment of score s or more about
K * n * exp(-rate * s) times; a logistic curve over that number, fitted on the
labelled texts, makes it a probability.

Null and blank texts have no passages and score as such.  Without labels of both
kinds every score is 0.  Rows with an equal id share a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.words import ALNUM_LOWER, slices, split_words
from shiftledger.sources.tables import read_table

#: Labelled texts that a model learns from, at most: drawn by hash of the id.
MOST_LABELLED = 20_000
#: Words in a lexicon, at most: those with the highest log-odds.
MOST_WORDS = 50_000
PRIOR = 0.5
#: Log-odds must exceed this by two standard errors.
SURE = 1.0
COST = 0.1
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_K = 0.1


@dataclass
class ToxicityModel:
    """Word hashes in order with their log-odds, the decay rate of chance scores, and the logistic curve."""

    words: np.ndarray
    odds: np.ndarray
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -np.inf


def _lexicon(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.join(F.broadcast(labels), "doc_id").select("toxic", F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)).alias("w"))
    pairs = words.select("toxic", F.explode(F.zip_with(
        F.concat(F.array(F.lit("")), "w"), "w", lambda a, b: F.struct(a.alias("before"), b.alias("word")))).alias("pair"))
    counts = pairs.where("pair.word IS NOT NULL").distinct().groupBy("pair.word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    counts = counts.persist()
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    odds = F.log((F.col("bad") + PRIOR) / (bad + 1)) - F.log((F.col("good") + PRIOR) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + PRIOR) + 1 / (F.col("good") + PRIOR))
    rows = counts.where(odds - 2 * error > SURE).select("word", odds.alias("odds"), "good") \
        .orderBy(F.desc("odds"), "word").limit(MOST_WORDS).collect()
    counts.unpersist()
    hashes = split_words(pa.array([r.word for r in rows], pa.string()), ALNUM_LOWER).hashes
    order = np.argsort(hashes)
    scores = np.array([r.odds for r in rows])
    chance = np.array([r.good + PRIOR for r in rows]) / (good + 1)
    return ToxicityModel(hashes[order], scores[order], _decay(scores, chance))


def _decay(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive rate at which the expected exponential score of a harmless word is 1."""
    low, high = 0.0, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (chance * np.exp(rate * scores)).sum() + (1 - chance.sum()) * np.exp(-rate * COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(high, 1e-3)


def segments(places: list[int], odds: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal segments of a text, given its scoring words: (first, last, score), in order.

    Keeps candidate segments with the running total before and after each; a new
    one swallows all from the nearest candidate that starts lower and ends lower.
    Each candidate knows the nearest one before it that starts lower, so the scan
    takes time in proportion to the number of scoring words.
    """
    held: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in zip(places, odds):
        before = total - cost * (place - at)
        total, at = before + score, place + 1
        first, last, left, right = place, place, before, total
        lower = len(held) - 1
        while True:
            while lower >= 0 and held[lower][2] >= left:
                lower = held[lower][4]
            if lower < 0 or held[lower][3] >= right:
                held.append((first, last, left, right, lower))
                break
            first, _, left, _, before = held[lower]
            del held[lower:]
            lower = before
    return [(a, b, right - left) for a, b, left, right, _ in held]


def _scan(shared):
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALNUM_LOWER)
                found: list[list[tuple[int, int, float]]] = [[] for _ in range(len(part))]
                if len(model.words):
                    spot = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
                    hit = np.flatnonzero(model.words[spot] == words.hashes)
                    cuts = np.searchsorted(hit, words.rows)
                    for row in np.flatnonzero(np.diff(cuts)).tolist():
                        own = hit[cuts[row]:cuts[row + 1]]
                        found[row] = [(a, b + 1, s) for a, b, s in segments(
                            (own - words.rows[row]).tolist(), model.odds[spot[own]].tolist())]
                best = np.array([max((s for *_, s in x), default=0.0) for x in found])
                surprise = np.where(best > 0, model.rate * best - np.log(_K * np.maximum(words.counts(), 1)), -10.0)
                new = {"surprise": pa.array(np.clip(surprise, -10.0, 50.0)), "passages": pa.array(
                    [[{"begin": a, "end": b, "score": s} for a, b, s in x] for x in found], kind)}
                kept = [c for c in part.schema.names if c not in new]
                yield pa.record_batch([*(part.column(c) for c in kept), *new.values()], names=[*kept, *new])

    return run


def _scanned(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    docs = docs.drop("surprise", "passages")
    return docs.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(model)), ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
         "surprise double, passages array<struct<begin: bigint, end: bigint, score: double>>"]))


def _fit_curve(x: np.ndarray, bad: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression on counts by Newton's method, with a weak pull to a slope of 0."""
    a = b = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * x + b)))
        n = bad + good
        slope, level = ((bad - n * p) * x).sum() - 0.1 * a, (bad - n * p).sum()
        w = n * p * (1 - p)
        h = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.clip(np.linalg.solve(h, [slope, level]), -1, 1)
        a, b = a + step[0], b + step[1]
    return max(a, 0.0), b


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from texts (doc_id, text) and labels (doc_id, toxic: 0 or 1)."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, MOST_LABELLED / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = docs.select("doc_id", "text")
    model = _lexicon(docs, labels)
    if len(model.words):
        known = _scanned(docs.join(F.broadcast(labels), "doc_id"), model)
        rows = known.groupBy(F.round("surprise", 1).alias("x")).agg(
            F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).collect()
        model.slope, model.offset = _fit_curve(*(np.array([r[c] for r in rows], float) for c in ("x", "bad", "good")))
    return model


def probability(model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-(F.lit(float(model.slope)) * F.col("surprise") + F.lit(float(max(model.offset, -700.0))))))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` (word ranges with their scores) to each document."""
    scored = _scanned(docs.drop("score"), model)
    return scored.withColumn("score", probability(model)).drop("surprise")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: probability of toxic text, learned without a third of the labels, which are held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
