import math
import random
import re

from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm import quality_rules as Q


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


def texts(rng):
    out = odd_texts() + ["a b\n\na b\n a b\na b", "x y z " * 20, "##a $% <b>\n##a $% <b>"]
    for _ in range(40):
        passage = sentence(rng, rng.randrange(6, 12))
        out.append("\n".join([sentence(rng, 12), passage, sentence(rng, 3), passage, sentence(rng, 30)]))
    return out


def test_counts_equal_plain_rule(spark):
    docs = rows(texts(random.Random(8)))
    got = {r.doc_id: tuple(r)[2:7] for r in Q.measures(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {i: plain(t) for i, t, *_ in docs}


def test_exact_binomial_bound(spark):
    def most(n, risk, error):
        below, k = 0.0, -1
        for j in range(n + 1):
            below += math.comb(n, j) * risk ** j * (1 - risk) ** (n - j)
            if below > error:
                return k
            k = j
        return k
    cases = spark.createDataFrame([(n,) for n in (0, 1, 50, 90, 91, 500, 1000)], "n long")
    for r in cases.withColumn("k", Q.allowed_rejections("n", 0.05, "0.01")).collect():
        assert r.k == most(r.n, 0.05, 0.01)


def test_rejects_bad_and_limits_false_rejections(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(3000):
        lang, bad = rng.choice(["en", "de", None]), rng.random() < 0.2
        text = sentence(rng, 60, 5000)
        docs.append((i, text.replace(" ", "## ") if bad else text + " #" * rng.randrange(3), lang, "s", 1))
        if rng.random() < 0.5:
            labels.append((i, int(not bad) if rng.random() < 0.97 else int(bad)))
    docs += [(9000 + i, t, "xx", "s", None) for i, t in enumerate([None, "", sentence(rng, 40), "w ## " * 30])]
    out = Q.judge(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in out.collect()}
    bad = {i for i, t, *_ in docs[:3000] if "## " in t}
    assert sum(kept[i] for i in bad) == 0
    assert sum(not kept[i] for i in range(3000) if i not in bad) <= 0.05 * 2400
    assert [kept[9000 + i] for i in range(4)] == [False, False, True, False]


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame(rows([sentence(random.Random(1), 30)]), SCHEMA).withColumn("quality", F.lit(0))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in Q.judge(docs, none).collect()] == [True]
    assert Q.judge(docs.limit(0), none).count() == 0
