"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.session import checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Connect every far end of a node's links to the smallest node around it.

    ``links`` holds ``node`` and ``other``.  The smallest node is found by an
    aggregate and joined back, so a node with very many links is a skewed join
    side, which adaptive execution splits, never one group in one task.
    """
    smallest = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("smallest"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node that occurs in a link
    to another node.  Links with a null end and links of a node to itself are
    ignored.  Two steps alternate until nothing changes: larger neighbours move
    to the smallest neighbour, then so do smaller ones; every component ends as
    a star around its smallest node after a number of rounds that grows with
    the logarithm of its size.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"),
                          (F.col(a) != F.col(b)).alias("apart"))
             .where("apart").select("node", "other").distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        small = _to_smallest(large)
        pairs = (small.select(F.explode(F.array(F.struct(F.col("other").alias("node"), F.col("smallest").alias("other")),
                                                F.struct("node", F.col("smallest").alias("other")))).alias("pair"))
                 .select("pair.node", "pair.other").where("node != other").distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select("node", F.col("other").alias("component"))
        before = now
