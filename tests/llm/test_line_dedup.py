import random
import re

from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows, sentence
from shiftledger.llm.line_dedup import drop_repeated_lines


def matches(a, b, near):
    if a == b:
        return True
    if min(len(a), len(b)) < near or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(docs, least=1, near=4):
    """Every line against every earlier one."""
    seen, out = [], []
    for i, text, *_ in sorted(docs, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = re.findall(r"[^\x20\x09-\x0D]+", line)
            if len(w) >= least:
                if not any(matches(w, x, near) for x in seen):
                    kept.append(line)
                seen.append(w)
            else:
                kept.append(line)
        out.append((i, None if text is None else "\n".join(kept)))
    return out


def test_equals_plain_rule(spark):
    rng = random.Random(12)
    pool = [sentence(rng, n) for n in (1, 3, 4, 5, 6, 9, 10, 11, 12, 30, 31, 60) for _ in range(3)]
    texts = odd_texts()
    for _ in range(120):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            w = rng.choice(pool).split()
            edit = rng.randrange(6)
            k = rng.randrange(len(w))
            if edit < 3:
                w[k:k + (edit != 1)] = [["new"], ["more", w[k]], []][edit][:2 if edit == 1 else 1]
            lines += ["  ".join(w), sentence(rng, rng.randrange(0, 20), 9999)]
        texts.append("\n".join(lines))
    docs = rows(texts)
    got = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == plain(docs)
    assert all(r.n_removed == (r.text or "").count("\n") * -1 + t.count("\n") for r, t in zip(got, texts) if r.text)


def test_other_word_order_hides_no_match(spark):
    menu = "Home {} Contact Shop Blog Help Jobs Press {}"
    texts = [menu.format("News About", 2022)] + [menu.format("About News", year) for year in range(2022, 2030)]
    long = sentence(random.Random(5), 300, 9999).split()
    texts += [" ".join(long[:k] + ["new"] + long[k + skip:]) for k, skip in ((0, 1), (63, 0), (64, 1), (128, 1), (299, 1))]
    texts += [" ".join(long), " ".join(long[:200] + long[201:])]
    docs = rows(texts)
    got = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == plain(docs)
    assert [i for i, r in enumerate(got) if r.text] == [0, 1, 9, 10, 11, 12, 13]


def test_short_lines(spark):
    docs = rows(["All rights reserved.\n\nPage 1 of 9", "All rights  reserved.\n\nPage 2 of 9\nPage one", "No rights reserved.\nPage two"])
    got = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [docs[0][1], "\nPage one", docs[2][1]]


def test_repeated_rows_and_empty_table(spark):
    line = sentence(random.Random(1), 12)
    docs = [(None, line, None, None, None), (4, line, None, None, None), (4, line, None, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("4", line), ("4", line), ("None", "")]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_of_the_documents_stay(spark):
    names = ["rank", "row_key", "gone", "line", "doc", "_likely", "n"]
    docs = spark.createDataFrame(rows(["one two\nthree", "one two\nfour", None]), SCHEMA)
    own = docs.withColumns({name: F.lit(name) for name in names})
    got = drop_repeated_lines(own).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["one two\nthree", "four", None]
    assert all(r[name] == name for r in got for name in names)
