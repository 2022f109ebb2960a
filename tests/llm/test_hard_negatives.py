import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import hard_negatives as H
from shiftledger.llm.split_tree import grow, leaves, ranges, within_reach

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def plain(rows, every=10, positives=5, negatives=5, least=80):
    """The rule as stated, over all pairs."""
    rows = [(i, label, np.array(v)) for i, label, v, _ in rows if label is not None and v and all(
        x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if a % every:
            continue
        scores = sorted((-int(v @ w), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            hard = [x for x in scores if x[2] != label and least * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            out += [(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up(n, seed=3, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width)) * 20
    return [(i, int(rng.integers(4)), [float(x) for x in np.floor(centres[i % 12] + rng.normal(size=width) * 4)], "clash")
            for i in range(n)]


def mined(spark, rows, **kw):
    df = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **kw)
    return sorted(map(tuple, df.collect()))


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up(900)
    rows += [(1000 + i, i % 2, rows[0][2], "copy") for i in range(300)]  # a third of all rows are copies
    want = plain(rows)
    assert mined(spark, rows) == want
    for name, value in (("SAMPLE", 100), ("LEAF", 50), ("SHARE", 60), ("_CELLS", 5000)):
        monkeypatch.setattr(H, name, value)
    assert mined(spark, rows) == want
    assert mined(spark, rows, positives=2, negatives=3, least_percent=50) == plain(rows, 10, 2, 3, 50)


def test_odd_rows(spark):
    rows = made_up(60) + [(100, 1, None, ""), (110, 1, [], ""), (120, None, [1.0] * 6, ""), (130, 2, [float("nan")] * 6, ""),
                          (140, 2, [None] * 6, ""), (150, 2, [float("inf")] * 6, "")]
    assert mined(spark, rows + rows[:7] + [(160, 2, [9.0], "")]) == plain(rows)
    assert mined(spark, []) == [] and mined(spark, rows[:1]) == []
    assert mined(spark, [(i, 1, v, "") for i, _, v, _ in rows[:40]]) == []


def test_tree_rules_out_leaves_but_loses_no_row():
    x = np.array([v for _, _, v, _ in made_up(2000, width=4)])
    tree = grow(x[::7], 10)
    for node, way, point, low, high in ranges(tree, x):
        if point < 0:
            tree.nodes[node].short[way], tree.nodes[node].long[way] = low, high
        else:
            tree.nodes[node].near[point, way], tree.nodes[node].far[point, way] = low, high
    of, queries = leaves(tree, x), x[:50]
    scores = queries @ x.T
    high = scores.max(axis=1)
    low = high * 0.9
    pairs = set(zip(*within_reach(tree, queries, low, high)))
    for q, row in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))):
        assert (q, of[row]) in pairs
    assert len(pairs) < 0.5 * len(queries) * len(tree.sizes)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_given_embeddings(spark, scale):
    from conftest import data_dir
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 100).cast("double"))
    rows = [(*r, "") for r in table.select("vec_id", "label", whole).collect()]
    assert mined(spark, rows) == plain(rows)
