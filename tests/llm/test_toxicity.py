import random
import time

import pytest
from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm import toxicity as T


def maximal(values):
    """Maximal segments by definition: take the best one, then go on to its left and right."""
    best, at = 0.0, None
    for a in range(len(values)):
        for b in range(a + 1, len(values) + 1):
            if sum(values[a:b]) > best + 1e-9:
                best, at = sum(values[a:b]), (a, b)
    if at is None:
        return []
    a, b = at
    return maximal(values[:a]) + [(a, b)] + [(x + b, y + b) for x, y in maximal(values[b:])]


def test_segments_equal_definition():
    rng = random.Random(6)
    for _ in range(300):
        values = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.1, 4)]) for _ in range(rng.randrange(1, 25))]
        hits = [i for i, v in enumerate(values) if v > 0]
        got = [(a, b + 1) for a, b, _ in T.segments(hits, [values[i] for i in hits], cost=1.0)]
        assert got == maximal(values)


@pytest.fixture(scope="module")
def model_and_docs(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(900):
        words = sentence(rng, rng.randrange(10, 90)).split()
        bad = i % 5 == 0
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["Vile", "NASTY", "foul,"]))
        docs.append((i, " ".join(words), "en", "s", 1))
        if i % 3:
            labels.append((i, int(bad)))
    frame = spark.createDataFrame(docs, SCHEMA)
    return T.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int")), frame


def test_held_out_texts(model_and_docs):
    model, docs = model_and_docs
    out = T.score(docs.withColumn("score", F.lit("clash")), model).where("doc_id % 3 = 0").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) and 0 <= r.score <= 1 for r in out)
    assert all(bool(r.passages) == (r.doc_id % 5 == 0) for r in out)


def test_odd_rows_and_no_labels(spark, model_and_docs):
    odd = spark.createDataFrame(rows(odd_texts()) + [(None, "vile " * 9, None, None, None)] * 2, SCHEMA)
    out = T.score(odd, model_and_docs[0]).collect()
    assert [r.score >= 0.7 for r in out] == [False] * len(odd_texts()) + [True, True]
    blank = T.learn(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 1e-9 for r in T.score(odd, blank).collect())
    assert T.score(odd.limit(0), blank).count() == 0


def test_scan_takes_time_in_proportion_to_the_hits():
    def seconds(n):
        began = time.perf_counter()
        # Rare hits: each starts lower than all before it.
        assert len(T.segments(list(range(0, 50 * n, 50)), [1.0] * n)) == n
        return time.perf_counter() - began

    assert seconds(200_000) < 5
