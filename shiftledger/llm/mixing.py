"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the total in proportion to its weight, but never
more than ``most_epochs`` times its own size; what a full source leaves is
shared among the others by weight until none is above its limit.  A source's
documents are then taken whole as often as its target covers it entirely, and
the rest of the target is filled with documents in a seeded random order.

Sizes are words between ASCII white space.  Null and blank texts have size 0.
Rows without a source form a source of their own.  Repeated rows count each
for itself.  The order depends on the seed, the id and the text only, so reruns
agree.  Of sources without words nothing is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.llm.graph import staged
from shiftledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources get in turn, in the order of their names.
TURNS = (5, 2, 1)
_BUCKETS = 12  # bits


def sizes(docs: DataFrame) -> DataFrame:
    """Key, id, source and size of each document."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def weigh_in_turn(sources: DataFrame, turns: tuple[int, ...] = TURNS) -> DataFrame:
    """Give sources the weights ``turns`` again and again, by code point, null last.

    Ranks come from a range partitioning and the number of rows in each part,
    so no task sees all sources.
    """
    by_name = F.col("source").asc_nulls_last()
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = staged(sources.repartitionByRange(parts, by_name).withColumn("part", F.spark_partition_id()), "sources")
    before = dealt.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(by_name)) - 1 + F.col("before")
    weights = F.array(*map(F.lit, turns))
    return dealt.join(before, "part").withColumn("weight", F.get(weights, (place % len(turns)).cast("int"))) \
        .drop("part", "before")


def water_fill(sources: DataFrame, share: float = 1.0, most_epochs: float = 3.0) -> DataFrame:
    """Add the ``target`` of each source (source, source_size, weight).

    All targets together are ``share`` of all sizes, as far as the limits allow.
    """
    limit = F.col("source_size") * most_epochs
    level, full = 0.0, -1
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        capped = limit <= F.col("weight") * level
        now, taken, weight = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not weight:
            break
        full, level = now, max(0.0, share * total - (taken or 0.0)) / weight
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def _copies(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How often each document is taken."""
    place = F.xxhash64(F.lit(seed), "row_key")
    sized = sized.withColumn("place", place).withColumn("bucket", F.shiftrightunsigned("place", 64 - _BUCKETS))
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")).withColumn("before", filled)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long")) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    cut = buckets.join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s"))) \
        .where("before <= rest").groupBy("s").agg(F.max(F.struct("bucket", "before")).alias("cut"))
    plan = staged(targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "rest", "cut"), "targets")
    known = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Only the bucket in which the target is reached needs its documents in order.
    edge = F.col("bucket") == F.col("cut.bucket")
    run = Window.partitionBy("source").orderBy("place", "row_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("cut.before") + F.coalesce(F.sum("size").over(run), F.lit(0))
    more: Column = (F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest"))
    at_edge = known.where(edge).withColumn("before", before).withColumn("more", more.cast("int")).drop("before")
    others = known.where(~edge | edge.isNull()).withColumn(
        "more", F.coalesce(((F.col("rest") > 0) & (F.col("bucket") < F.col("cut.bucket"))).cast("int"), F.lit(0)))
    return others.unionByName(at_edge).select(
        "row_key", "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies"))


def mix(docs: DataFrame, share: float = 1.0, most_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Plan a mixture: a row per document with size, source_size, target (its source's) and copies."""
    sized = staged(sizes(docs), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(water_fill(staged(weigh_in_turn(sources), "weights"), share, most_epochs), "filled")
    return _copies(sized, targets, seed)


def mixed(docs: DataFrame, share: float = 1.0, most_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixture itself: each document as often as it is taken, with the number of the copy as ``epoch``.

    An ``epoch`` that the documents have already is replaced; all their other columns stay.
    """
    plan = mix(docs, share, most_epochs, seed).where("copies > 0").groupBy("row_key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct(*(c for c in docs.columns if c != "epoch")).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(plan, "row_key").select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mixture takes of it."""
    plan = mix(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")
