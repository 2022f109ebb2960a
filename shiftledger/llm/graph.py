"""Connected components of a graph held as a table of links, without collecting any of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.session import new_run_dir

_PLACE = "struct<place: long, node: long>"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it again: lineage ends there and its size is known."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b: long) the root of its component, as (node, root).

    Each turn joins every node to the neighbour that comes first in an order
    drawn anew by hash, and shrinks the graph to what is left.  The expected
    number of nodes falls by a constant factor each turn, whatever the shape.
    Nodes that only link to themselves are their own roots.
    """
    found = None
    turn = 0
    while True:
        order = {c: F.struct(F.xxhash64(F.lit(turn), c), c) for c in ("a", "b")}
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.least(order["a"].cast(_PLACE), order["b"].cast(_PLACE))).alias("first"))
        parent = staged(first.select(F.col("a").alias("node"), F.col("first.node").alias("root")), "parents")
        found = parent if found is None else staged(
            found.join(parent.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root")), "roots")
        ends = links
        for side in ("a", "b"):
            ends = ends.join(parent.select(F.col("node").alias(side), F.col("root").alias("new")), side) \
                .drop(side).withColumnRenamed("new", side)
        links = staged(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
        turn += 1
        if links.isEmpty():
            return found


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same within one task: each node with the smallest node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (root[left], root[right], left, right):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
        if (before == root).all():
            return nodes, nodes[root]
