import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from corpora import SCHEMA, odd_texts, rows
from shiftledger.llm import pseudonyms as P

# All personal values below are made up for the test.
KEY = "it's a \\ key"


def valid(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def run(spark, texts, key=KEY):
    out = P.pseudonymise(spark.createDataFrame(rows(texts), SCHEMA), key).orderBy("doc_id").collect()
    return [r.text for r in out], [r.n_replaced for r in out]


def test_formats_and_links(spark):
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [f"pay {card} or {other}, call +1 (136) 555-7479.", f"from 10.1.2.255 on 2024-02-29 {card}",
             "29.02.2024 02/29/2024 2023-02-29 999.1.1.1 4111111111111112", "née jo.5@mail1.example.com x",
             'token = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"', *odd_texts()]
    (a, b, c, d, e, *rest), counts = run(spark, texts)
    found = re.fullmatch(r"pay (\d{4} \d{4} \d{4} \d{4}) or (\d{4}-\d{4}-\d{4}-\d{4}), call \+1 \(\d{3}\) \d{3}-\d{4}\.", a)
    assert found and valid(found[1]) and valid(found[2]) and found[1] != card
    again = re.fullmatch(r"from (\d+\.\d+\.\d+\.\d+) on (\d{4}-\d\d-\d\d) (.*)", b)
    assert again[3] == found[1] and max(map(int, again[1].split("."))) < 256
    day = dt.date.fromisoformat(again[2])
    assert c == f"{day:%d.%m.%Y} {day:%m/%d/%Y} 2023-02-29 999.1.1.1 4111111111111112"
    assert re.fullmatch(r"née u[0-9a-f]{16}@mail\.invalid x", d)
    assert re.fullmatch(r'token = "[0-9A-F]{40}"', e) and e != texts[4]
    assert rest == odd_texts() and counts == [3, 3, 2, 1, 1] + [0] * len(rest)
    assert run(spark, texts, "another key")[0][0] != a


def test_cards_between_other_digits(spark):
    card, grouped = "4111111111111111", "4111 1111 1111 1111"
    forms = ["{} 12/27", "{} 123", "12/27 {}", "27 {} 123", "{} 2024", "no {}.", "1234 {}"]
    (alone, alone_grouped, *out), _ = run(spark, [card, grouped, *[f.format(x) for x in (card, grouped) for f in forms]])
    assert alone != card and alone_grouped.replace(" ", "") == alone and valid(alone)
    assert out == [f.format(x) for x in (alone, alone_grouped) for f in forms]
    kept = ["2019 2020 2021 2022 2023 2024", "4111111111111112 12/27", "4111111111111111abc"]
    assert run(spark, kept)[0] == kept


def test_national_phones_and_further_dates(spark):
    texts = ["+1 (521) 555-6210", "(521) 555-6210", "521-555-6210", "+44 20 7946 0958", "020 7946 0958", "+45 12 34 56 78",
             "1990-12-25", "1990-12-25T10:00:00", "25/12/1990", "25-12-1990", "12/25/1990"]
    out, counts = run(spark, texts)
    assert counts == [1] * len(texts)
    assert [re.sub(r"\d", "0", x) for x in out] == [re.sub(r"\d", "0", x) for x in texts]
    assert out[0] == f"+1 {out[1]}" and re.sub(r"\D", "", out[1]) == out[2].replace("-", "")
    assert out[3][:3] == "+44" and out[5][:3] == "+45"
    day = dt.date.fromisoformat(out[6])
    assert out[7:] == [f"{day}T10:00:00", f"{day:%d/%m/%Y}", f"{day:%d-%m-%Y}", f"{day:%m/%d/%Y}"]


@pytest.mark.parametrize("digits", [2, 3, 5])
def test_is_a_permutation(spark, digits):
    n = 10 ** digits if digits < 5 else 100_000
    values = spark.range(n).select(F.lpad(F.col("id").cast("string"), digits, "0").alias("d"))
    out = values.select(F.expr(P.permuted_digits("d", KEY, "'x'")).alias("p"))
    assert out.distinct().count() == n and out.where(f"length(p) <> {digits}").count() == 0


def test_empty_table_and_clashing_column(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("n_replaced", F.lit(1))
    assert P.pseudonymise(docs, KEY).columns == [*docs.columns]
