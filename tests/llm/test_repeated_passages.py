import hashlib
import random
import re

from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm.repeated_passages import remove_repeats


def plain(docs, window):
    """The rule as stated, window by window."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in docs]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def result(spark, docs, **kw):
    df = remove_repeats(spark.createDataFrame(docs, SCHEMA).withColumn("row_key", F.lit("clash")), **kw)
    return sorted(map(tuple, df.select("doc_id", "n_words", "n_removed", "text").collect()))


def test_equals_plain_rule(spark):
    rng = random.Random(5)
    shared = [sentence(rng, n) for n in (12, 13, 14, 20, 60)]
    texts = odd_texts()
    for _ in range(150):
        texts.append(" ".join(x for _ in range(rng.randrange(1, 5))
                              for x in (sentence(rng, rng.randrange(0, 30)), rng.choice(shared))))
    texts += texts[20:40] + ["same " * 40, "same " * 50]
    docs = rows(texts)
    rng.shuffle(docs)
    assert result(spark, docs) == plain(docs, 13)
    assert result(spark, docs, window=5, period=3) == plain(docs, 5)


def test_odd_rows(spark):
    text = sentence(random.Random(1), 30)
    docs = [(None, text, None, None, None), (5, text, None, None, None), (5, text, None, None, None)]
    out = {}
    for i, n, gone, kept in result_with_null(spark, docs):
        out.setdefault(i, []).append((n, gone))
    assert out == {5: [(30, 0), (30, 0)], None: [(30, 30)]}
    assert result(spark, []) == []


def result_with_null(spark, docs):
    return map(tuple, remove_repeats(spark.createDataFrame(docs, SCHEMA)).select(
        "doc_id", "n_words", "n_removed", "text").collect())


def test_digest_of_kept_words(spark, small_root):
    from shiftledger.llm.repeated_passages import repeated_passages
    docs = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in plain(docs, 13)}
    got = {r[0]: tuple(r[1:4]) for r in repeated_passages(spark, small_root).collect()}
    assert got == want
