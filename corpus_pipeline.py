"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the last adds ``epoch``, the number of the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import decontaminate, line_dedup, mixing, ngram_join, toxicity
from shiftledger.llm.graph import staged
from shiftledger.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date after the text has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    model = toxicity.learn(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return toxicity.score(docs, model).where("score < 0.7").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier document has; drop documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs)
    return _measured(cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word runs, similarity 0.8 or more."""
    return ngram_join.keep_first(docs, size=5, percent=80)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages; drop documents that mostly consist of them."""
    return _measured(decontaminate.decontaminate(docs, read_table(spark, root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that each source gets its share of words."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
