import random

import pytest
from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm import mixing


def filled(sizes, weights, total, cap):
    """Water-filling source by source."""
    free, target = set(sizes), {}
    while free:
        level = (total - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if cap * sizes[s] <= level * weights[s]}
        if not over:
            return target | {s: level * weights[s] for s in free}
        target |= {s: cap * sizes[s] for s in over}
        free -= over
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    docs = []
    for k, (source, n) in enumerate([("a", 300), ("b", 6), ("c", 40), ("é", 90), ("Z", 400), (None, 50), ("", 70)]):
        docs += rows([sentence(rng, rng.randrange(1, 80)) for _ in range(n)], 1000 * k, source=source)
    docs += rows(odd_texts(), 90_000, source="a")
    out = mixing.mix(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(out) == len(docs)
    sizes = {}
    for _, text, _, source, _ in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want = filled(sizes, weights, sum(sizes.values()), 3)
    taken = {}
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for source, words in taken.items():
        assert abs(words - want[source]) <= 40
    again = mixing.mix(spark.createDataFrame(docs[::-1], SCHEMA)).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_mixture_repeats_rows_and_odd_input(spark):
    docs = rows(["a b c d"] * 3, source="x") + rows(["one two"] * 40, 50, source="y") + [(None, None, None, None, None)]
    got = mixing.mixed(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sum(r.source == "x" for r in got) == 9 and max(r.epoch for r in got) == 3
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame(rows([None, ""]), SCHEMA)).where("copies > 0").count() == 0


def test_columns_of_the_documents_stay(spark):
    own = spark.createDataFrame(rows(["a b c"] * 4), SCHEMA).withColumns({c: F.lit(c) for c in ("copies", "row_key", "size", "epoch")})
    got = mixing.mixed(own).collect()
    assert got and all((r.copies, r.row_key, r["size"]) == ("copies", "row_key", "size") and r.epoch >= 1 for r in got)
