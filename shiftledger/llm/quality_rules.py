"""Quality rules whose cutoffs limit the false rejections, proven on labelled documents.

Each document gets rates of symbols, shouting, table bars, repeated lines and
repeated passages, each measured against a usual limit; the largest of these
ratios is its ``strain``.  Every language has one cutoff on the strain.  It is
chosen on labelled documents such that, of the good documents, at most ``risk``
are rejected: an exact binomial test must rule out a higher rate.  Cutoffs are
tested from the mildest on and the first failure ends the row, so a row needs
no correction; the languages share the error level equally.  Of the cutoffs that
pass, the one is taken that rejects the most labelled bad documents over good
ones.  A language with too few labels has no cutoff and rejects nothing.

Everything runs as DataFrame operations.  Null and blank texts have no words and
fail the base rules.  Rows without a language form one of their own.  Repeated
rows are judged alike.  A repeated label counts once for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.llm.graph import staged
from shiftledger.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 8
#: Rates above these values are unusual in prose.
LIMITS = {"n_symbols": 0.1, "n_shouts": 0.1, "n_bars": 0.1, "n_capitals": 1.0, "n_repeat_words": 0.3}
_STEPS = 8  # cutoffs for each doubling of the strain


def _pairs(hashes: Column, step: int) -> Column:
    """Hash each item with the one ``step`` places on; the last ``step`` items have no partner."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


#: Words covered by windows whose hash occurs more than once; ``ranked`` has (hash, place) in order.
COVERED = f"""
    aggregate(
      sort_array(transform(filter(
        transform(ranked, (x, k) -> struct(x.i AS i, (k > 0 AND ranked[greatest(k - 1, 0)].h = x.h)
          OR (k < size(ranked) - 1 AND ranked[least(k + 1, size(ranked) - 1)].h = x.h) AS twice)),
        x -> x.twice), x -> x.i)),
      struct(0 AS total, 0 AS end),
      (a, i) -> struct(a.total + i + {RUN} - greatest(i, a.end) AS total, i + {RUN} AS end),
      a -> a.total)"""


def measures(docs: DataFrame) -> DataFrame:
    """Counts for each document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the rules' counts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.size(F.array_distinct("windows")) < F.size("windows")
    base = docs.select(
        "doc_id", "lang", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!!")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\|")).cast("long").alias("n_bars"),
        F.regexp_count(text, F.lit("[A-Z]{2}")).cast("long").alias("n_capitals"))
    # Windows of 1, 2, 4 and 8 words; each column is used often, so each is computed once.
    hashed = base.withColumn("single", F.transform("words", lambda w: F.xxhash64(w))) \
        .withColumn("double", _pairs(F.col("single"), 1)).withColumn("quad", _pairs(F.col("double"), 2)) \
        .withColumn("windows", _pairs(F.col("quad"), 4))
    return hashed.withColumn("ranked", F.when(twice, ranked)).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ranked").isNotNull(), F.expr(COVERED)).otherwise(0).cast("long").alias("n_repeat_words"),
        "n_shouts", "n_bars", "n_capitals")


def _strain() -> Column:
    """The cutoff step of the largest ratio of a rate to its limit; steps grow with the strain."""
    ratios = [F.col(c) / F.greatest("n_words", F.lit(1)) / limit for c, limit in LIMITS.items()]
    return F.floor(F.log2(F.greatest(*ratios, F.lit(1 / 64))) * _STEPS).cast("int")


def allowed_rejections(n: str, risk: float, error: str) -> Column:
    """The most false rejections among ``n`` good documents that still prove a rate of at most ``risk``.

    Adds up exact binomial probabilities; -1 if even none would not prove it.
    """
    return F.expr(f"""
        aggregate(sequence(0L, cast(ceil({risk} * {n}) AS bigint)),
          struct({n} * ln(1 - {risk}) AS log_p, 0D AS below, -1L AS most),
          (a, j) -> struct(
            a.log_p + ln(greatest({n} - j, 1e-9D) / (j + 1)) + ln({risk} / (1 - {risk})) AS log_p,
            a.below + exp(a.log_p) AS below,
            if(a.below + exp(a.log_p) <= {error}, j, a.most) AS most),
          a -> a.most)""")


def cutoffs(judged: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cutoff of each language (lang, cutoff), from labelled documents (lang, strain, quality)."""
    good, bad = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    steps = staged(judged.groupBy("lang", "strain").agg(good.alias("good"), bad.alias("bad")), "strains")
    strata = max(1, steps.select("lang").distinct().count())
    whole = Window.partitionBy("lang")
    down = whole.orderBy(F.desc("strain"))
    tested = steps.withColumn("n", F.sum("good").over(whole)).select(
        "lang", "strain", F.sum("good").over(down).alias("lost"), F.sum("bad").over(down).alias("caught"),
        allowed_rejections("n", risk, str(error / strata)).alias("allowed"))
    passed = tested.where("lost <= allowed AND caught > lost")
    return passed.groupBy("lang").agg(F.max(F.struct(F.col("caught") - F.col("lost"), "strain"))["strain"].alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measure every document and decide whether to keep it (base_failed, kept)."""
    measured = staged(measures(docs).withColumn("strain", _strain()), "measures")
    labelled = measured.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    limits = staged(cutoffs(labelled, risk, error).withColumnRenamed("lang", "of"), "cutoffs")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of") \
        .withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & F.coalesce(F.col("strain") < F.col("cutoff"), F.lit(True)))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality counts, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    return judge(docs, read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
