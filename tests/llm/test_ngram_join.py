import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm import ngram_join
from shiftledger.llm.graph import components


def plain(docs, size, percent):
    """All pairs, then groups by repeated merging."""
    sets = []
    for _, text, *_ in docs:
        w = [x.encode().lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group, links = list(range(len(docs))), [0] * len(docs)
    for a in range(len(docs)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {}
    for g, (i, *_) in zip(group, docs):
        first[g] = min(first.get(g, i), i)
    return sorted((i, len(s), first[g], n) for (i, *_), s, g, n in zip(docs, sets, group, links))


def near_copies(rng):
    texts = odd_texts() + ["One", "a b c", "A B C", "a b d"]
    for n, copies, edits in ((60, 25, 4), (150, 20, 12), (25, 10, 2), (300, 6, 3)):
        base = sentence(rng, n).split()
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(n)] = rng.choice(["x", "y", "w1 w2"])
            texts.append(" ".join(copy))
    passage = sentence(rng, 40)
    texts += [f"{sentence(rng, rng.randrange(3, 60))} {passage}" for _ in range(40)]
    return texts + texts[12:30] + [sentence(rng, 30) for _ in range(30)]


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 700])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(11)
    docs = rows(near_copies(rng))
    rng.shuffle(docs)
    got = ngram_join.near_duplicates(spark.createDataFrame(docs, SCHEMA), size=4, percent=85)
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id", "n_links").collect())) == plain(docs, 4, 85)


def test_small_blocks_count_links_once():
    base = sentence(random.Random(4), 60, 9999)
    x, y, z = ((i, f"{base} {i}") for i in (1, 2, 3))
    # A block's search within itself, then the same block against another one.
    tasks = [(x, 1, -2), (y, 1, -2), (x, 2, 0), (y, 2, 0), (z, 2, 1)]
    batch = pa.RecordBatch.from_pylist([{"text": t.encode(), "set_id": i, "copies": 1, "task": task, "side": side}
                                        for (i, t), task, side in tasks])
    shared = SimpleNamespace(value=np.zeros(ngram_join.COUNTERS, np.uint64))
    links = {}
    for found in ngram_join._search_groups(4, 85, shared)(iter([batch])):
        for r in found.to_pylist():
            links[r["a"]] = links.get(r["a"], 0) + r["links"]
    assert links == {1: 2, 2: 2, 3: 2}


def test_one_stays_and_odd_rows(spark):
    text = sentence(random.Random(2), 20)
    docs = [(None, text, None, None, None), (3, text, None, None, None), (3, text, None, None, None),
            (9, None, None, None, None)]
    got = ngram_join.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.first, r.n_links) for r in got) == [
        ("3", 3, True, 2), ("3", 3, True, 2), ("9", 9, True, 0), ("None", 3, False, 2)]
    assert ngram_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501), (900, 900)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(201)), [500, 501, 502], [900]]
