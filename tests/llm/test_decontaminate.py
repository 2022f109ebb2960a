import random
import re

import pytest

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm import decontaminate as D

ITEMS = "item_id long, text string, note string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, window):
    wanted = {}
    for name, text, *_ in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1)) if w else ():
            wanted.setdefault(tuple(w[k:k + window]), set()).add(str(name))
    sizes = {len(x) for x in wanted}
    out = []
    for i, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if names := wanted.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= names
        out.append((i, len(w), len(hit), tuple(sorted(found))))
    return sorted(out)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(7)
    items = [(i, sentence(rng, rng.choice([0, 1, 2, 4, 9, 10, 11, 25, 40]), 12).replace(" ", rng.choice([" ", ", ", "\n"])), "x")
             for i in range(60)]
    items += [(60, None, None), (61, items[9][1], None), (62, "Rare É words", None), (62, "again rare", None)]
    texts = odd_texts()
    for _ in range(200):
        parts = [sentence(rng, rng.randrange(0, 12), rng.choice([12, 5000]))]
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(passage) + 1)
            parts += [" ".join(passage[a:a + rng.randrange(30)]).upper(), sentence(rng, 5, 5000)]
        texts.append(" ".join(parts))
    return rows(texts + ["rare é words", "rare É-WORDS again rare"]), items


@pytest.mark.parametrize("most_words", [D.MOST_WORDS, 150])
def test_equals_plain_rule(spark, case, monkeypatch, most_words):
    docs, items = case
    monkeypatch.setattr(D, "MOST_WORDS", most_words)
    found = D.overlap(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS))
    got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect())
    assert got == plain(docs, items, 10)


def test_passages_are_cut_and_clean_texts_stay(spark, case):
    _, items = case
    items = [x for x in items if len(words(x[1])) > 10]
    rng = random.Random(3)
    long = words(items[0][1])
    joined = " ".join(long[:9]) + " " + " ".join(words(items[1][1])) + " " + " ".join(long[9:])
    texts = [f"{sentence(rng, 60, 9999)}\n{items[0][1]} {sentence(rng, 30, 9999)}", f"{sentence(rng, 90, 9999)} {joined}",
             items[2][1], *odd_texts(), sentence(rng, 50, 9999)]
    docs = rows(texts)
    kept = D.decontaminate(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS))
    assert kept.schema.simpleString() == spark.createDataFrame(docs, SCHEMA).schema.simpleString()
    out = {r.doc_id: r.text for r in kept.collect()}
    assert 2 not in out and set(out) == set(range(len(texts))) - {2}
    assert [out[i] for i in range(3, len(texts))] == texts[3:]
    assert all(n == 0 for _, _, n, _ in plain([(i, t) for i, t in out.items()], items, 10))
    assert words(out[0]) == words(texts[0])[:60] + words(texts[0])[-30:]


def test_division_of_items_changes_nothing(spark, case, monkeypatch):
    rng = random.Random(8)
    a, b = sentence(rng, 30, 9999), sentence(rng, 30, 9999)
    both = [(0, a, None), (1, b, None), (2, " ".join(a.split()[20:] + b.split()[:5]), None)]
    half = " ".join(b.split()[:15])
    texts = [f"{a} {sentence(rng, 40, 9999)} {b}", f"{sentence(rng, 90, 9999)} {a} {b.split()[0]} {half}",
             f"{sentence(rng, 90, 9999)} {a} {' '.join(b.split()[:5])} {sentence(rng, 9, 9999)}",
             f"{sentence(rng, 90, 9999)} {' '.join(a.split()[:6])} {b} {' '.join(a.split()[6:12])} end"]
    for docs, items in ((rows(texts), both), case):
        tables = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)
        whole = sorted(map(str, D.decontaminate(*tables).collect()))
        with monkeypatch.context() as patch:
            patch.setattr(D, "MOST_WORDS", 30 if items is both else 300)
            assert sorted(map(str, D.decontaminate(*tables).collect())) == whole
        if items is both:
            assert len(whole) == 3


def test_empty_tables(spark, case):
    docs, items = case
    none = spark.createDataFrame([], SCHEMA)
    assert D.overlap(none, spark.createDataFrame(items, ITEMS)).count() == 0
    some = spark.createDataFrame(docs, SCHEMA)
    assert D.overlap(some, spark.createDataFrame([], ITEMS)).where("n_hit > 0").count() == 0
    assert D.decontaminate(some, spark.createDataFrame([], ITEMS)).count() == len(docs)
