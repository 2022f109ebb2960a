"""Removal of lines that an earlier document, or the same one, already has almost word for word.

Lines are compared word by word.  Two lines are equal if their words are; two
lines of ``near_words`` words or more also match if one word is changed, added
or left out.  A line goes if a matching line comes earlier, by document id and
then by place.  Lines of fewer than ``least_words`` words always stay, and so do
blank lines.  Lines are judged on the input, so what goes from one document does
not depend on others.

Near matches come from a deletion-neighbourhood join.  A line's neighbourhood is
the line with any one word left out; lines that match share a member of it.
Members are hashed in word order, so every line that has an equal member is a
match, and joining each member with the earliest such line is enough: a group of
any size makes no more rows than its lines have members.  The edit distance of
each pair is still checked on the words, against chance hits.  Most lines have no
partner at all, so only those enter that share their first or last half with
another line.

Null texts stay null.  Documents without an id come last.  Rows equal in id and
text count as one document.  Other columns are kept.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.graph import staged
from shiftledger.llm.prefilter import likely, with_likely
from shiftledger.sources.tables import read_table

_LAST = (1 << 63) - 1
SPACE = r"[\x20\x09-\x0D]+"
PLACE = ("rank", "row_key", "line")
_BLOCK = 64


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, SPACE), "")


def _halves(words: Column, n: Column, near_words: int) -> Column:
    """Hashes of the first and last half, for a partner of the same length and for one a word shorter."""
    def ends(half: Column) -> Column:
        return F.array(F.xxhash64(F.lit("first"), half, F.slice(words, F.lit(1), half)),
                       F.xxhash64(F.lit("last"), half, F.slice(words, n - half + 1, half)))

    half = F.floor(n / 2).cast("int")
    return F.when((n % 2 == 0) & (n > near_words), F.concat(ends(half), ends(half - 1))).otherwise(ends(half))


def _lines(keyed: DataFrame, least_words: int, near_words: int) -> DataFrame:
    """Each line that may go: where it is, a hash of its words, and of its halves if near matches count."""
    # Split before the rows are made, so that the filter on the number of words does not split again.
    lines = keyed.select("rank", "row_key", F.posexplode(F.transform(F.split("doc.text", "\n", -1), _words)).alias("line", "words")) \
        .withColumn("n", F.size("words")).where(F.col("n") >= max(least_words, 1))
    joined = F.unhex(F.md5(F.array_join("words", " ").cast("binary")))
    return lines.select(*PLACE, joined.alias("id"), F.when(F.col("n") >= near_words, _halves(F.col("words"), F.col("n"), near_words)).alias("halves"))


def _one_edit_apart(a: str, b: str) -> str:
    """SQL: the words before and after one edit cover the shorter of two word lists."""
    same = f"zip_with({{0}}, {{1}}, (x, y) -> x <=> y)"
    lead = f"(array_position({same.format(a, b)}, false) - 1)"
    tail = f"(array_position({same.format(f'reverse({a})', f'reverse({b})')}, false) - 1)"
    return f"abs(size({a}) - size({b})) <= 1 AND ({lead} < 0 OR {lead} + {tail} >= greatest(size({a}), size({b})) - 1)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands in there."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _scan(values: Column) -> Column:
    """The exclusive-or of the first 0, 1, 2, ... values."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda s, x: F.array_append(s, F.element_at(s, -1).bitwiseXOR(x)))


def _neighbourhood(words: Column) -> Column:
    """Hashes of a line (out = -1) and of the line without each of its words (out = place of the word).

    A list's hash is the exclusive-or of its words' hashes, each taken with its
    place.  Words behind the one left out move up by one place.
    """
    def members(marks: Column) -> Column:
        # Scanned in blocks, since appending to an array copies it.
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(marks) / _BLOCK).cast("int")), lambda k: _scan(F.transform(
            F.slice(marks, k * _BLOCK + 1, F.lit(_BLOCK)), lambda m: m["here"].bitwiseXOR(m["moved"]))))
        moved = F.aggregate(marks, F.lit(0).cast("long"), lambda s, m: s.bitwiseXOR(m["moved"]))
        return _once(F.struct(blocks.alias("blocks"), moved.alias("moved")), lambda x: _once(
            _scan(F.transform(x["blocks"], lambda b: F.element_at(b, -1))), lambda starts: F.concat(
                F.array(F.struct(F.element_at(starts, -1).bitwiseXOR(x["moved"]).alias("sum"), F.lit(-1).alias("out"))),
                F.transform(marks, lambda m, i: F.struct(
                    F.get(starts, F.floor(i / _BLOCK).cast("int")).bitwiseXOR(
                        F.get(F.get(x["blocks"], F.floor(i / _BLOCK).cast("int")), i % _BLOCK))
                    .bitwiseXOR(m["moved"]).bitwiseXOR(x["moved"]).alias("sum"), i.alias("out"))))))

    return _once(F.transform(words, lambda w, i: F.struct(F.xxhash64(w, i).alias("here"), F.xxhash64(w, i - 1).alias("moved"))), members)


def near_lines(lines: DataFrame) -> DataFrame:
    """The earliest near match of each line (id, words, first): rows (id, match).

    ``first`` is where a line first occurs.
    """
    members = lines.select("id", "first", F.explode(_neighbourhood(F.col("words"))).alias("m")).select("id", "first", "m.sum", "m.out")
    # Equal members with the word out of the same place are a changed word; a whole line that equals a member, a missing one.
    heads = staged(members.groupBy("sum", "out").agg(F.min(F.struct("first", "id")).alias("head"), F.count("*").alias("n")), "heads")
    changed = heads.where("out >= 0 AND n > 1").select("sum", "out", F.col("head").alias("changed"))
    moved = heads.groupBy("sum").agg(
        F.min(F.when(F.col("out") < 0, F.col("head"))).alias("whole"),
        F.min(F.when(F.col("out") >= 0, F.col("head"))).alias("longer")).where("whole IS NOT NULL AND longer IS NOT NULL")
    changed, moved = staged(changed, "changed"), staged(moved, "moved")
    other = F.when(F.col("out") < 0, F.col("longer")).otherwise(F.col("whole"))
    # Few members have a partner; the others stay where they are.
    met = likely(members, changed.select("sum").union(moved.select("sum")), "sum")
    found = met.join(changed, ["sum", "out"], "left").join(moved, "sum", "left") \
        .select("id", "first", F.explode(F.array("changed", other)).alias("head"))
    pairs = staged(found.where("head.first < first").select(
        "id", F.col("head.id").alias("other"), F.col("head.first").alias("match")).distinct(), "pairs")
    checked = pairs.join(lines.select("id", F.col("words").alias("a")), "id") \
        .join(lines.select(F.col("id").alias("other"), F.col("words").alias("b")), "other").where(_one_edit_apart("a", "b"))
    return checked.groupBy("id").agg(F.min("match").alias("match"))


def drop_repeated_lines(docs: DataFrame, least_words: int = 1, near_words: int = 4) -> DataFrame:
    """Cut lines that match an earlier line out of ``text``; adds n_lines (before) and n_removed."""
    docs = docs.drop("n_lines", "n_removed")
    # A document's own columns stay together, so their names cannot clash with those used here.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"),
                        F.coalesce("doc_id", F.lit(_LAST)).alias("rank"))
    lines = staged(_lines(keyed, least_words, near_words), "lines")
    first = staged(lines.groupBy("id").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"),
                                           F.first("halves").alias("halves")), "distinct-lines")

    halves = first.select("id", F.explode("halves").alias("half"))
    shared = staged(halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("half"),
                    "halves")
    maybe = halves.join(shared, "half").select("id").distinct().join(first.select("id", "first"), "id")
    wanted = staged(maybe.groupBy("first.row_key").agg(
        F.collect_set(F.struct(F.col("first.line").alias("line"), "id", "first")).alias("wanted")), "wanted")
    texts = likely(keyed.select("row_key", F.col("doc.text").alias("text")), wanted).join(wanted, "row_key").select("wanted", F.split("text", "\n", -1).alias("all"))
    near = near_lines(staged(
        texts.select("all", F.explode("wanted").alias("x")).select("x.id", "x.first", _words(F.get("all", F.col("x.line"))).alias("words"))
        .dropDuplicates(["id"]), "near-lines"))

    heads = staged(first.join(near, "id", "left").where("copies > 1 OR match IS NOT NULL")
                   .select("id", F.least("first", "match").alias("head")), "heads")
    gone = staged(lines.select(*PLACE, "id").join(heads, "id").where(F.struct(*PLACE) > F.col("head"))
                  .groupBy("row_key").agg(F.collect_set("line").alias("gone")), "gone")
    marked = with_likely(keyed.select("doc", "row_key"), gone)
    # Documents that keep all lines need not meet the table of lines that go.
    whole = marked.where("NOT _likely").select("doc", F.lit(None).cast("array<int>").alias("gone"))
    judged = whole.union(marked.where("_likely").join(gone, "row_key", "left").select("doc", "gone"))
    every = F.split("doc.text", "\n", -1)
    left = F.filter(every, lambda x, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    return judged.select(
        *[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns],
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier one has, and how many lines went."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
