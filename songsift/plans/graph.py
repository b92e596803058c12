"""Graph analytics over the bipartite query-song graph of the search log.

Nodes are query ids and song ids; an edge joins a query id to every song
acted on after it.  Both algorithms iterate joins and aggregates over the
edge table; the working state (one row per node) is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
costs the current round.

The edge table is deliberately not pre-partitioned: while the per-node state
is small it is broadcast and the edges never move; once it is large the join
shuffles, and adaptive execution splits the partition of a query or song
that holds a large share of the edges.  A fixed bucketing would save that
shuffle but pin every edge of a hot node to one task in every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id
from songsift.session import checkpoint_dir


def query_song_edges(logs: DataFrame, weighted: bool = False) -> DataFrame:
    """Distinct (queryid, song) edges over rows with a text and an item; with
    ``weighted`` the number of records per edge as ``weight``.

    Texts are hashed after reducing the log to distinct (text, song) pairs.
    """
    per_text = logs.where(F.col("q").isNotNull() & F.col("id").isNotNull()) \
        .groupBy("q", "id").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_text.select(query_id("q").alias("queryid"), F.col("id").alias("song"), "n")
    if weighted:
        return keyed.groupBy("queryid", "song").agg(F.sum("n").alias("weight"))
    return keyed.select("queryid", "song").distinct()


def connected_queries(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every query id with the smallest query id of its connected component.

    Each round moves labels query -> song -> query (min aggregates) and then
    applies pointer jumping (a label takes its own label's label), which
    shortens long chains geometrically.  Stops when a round changes nothing.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.select("queryid", "song").checkpoint()
    labels = edges.select("queryid").distinct().withColumn("label", F.col("queryid")).checkpoint()
    for _ in range(max_rounds):
        song_labels = edges.join(labels, on="queryid").groupBy("song").agg(
            F.min("label").alias("slabel"))
        via_songs = edges.join(song_labels, on="song").groupBy("queryid").agg(
            F.min("slabel").alias("cand"))
        moved = labels.join(via_songs, on="queryid", how="left").select(
            "queryid", F.least("label", F.coalesce("cand", "label")).alias("label"))
        jumps = moved.select(F.col("queryid").alias("label"), F.col("label").alias("jump"))
        jumped = moved.join(jumps, on="label", how="left").select(
            "queryid", F.least("label", F.coalesce("jump", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), on="queryid") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def query_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``queryid, component, queries``: the component label and its query count."""
    labels = connected_queries(edges, max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("queries"))
    return labels.join(sizes, on="label").select(
        "queryid", F.col("label").alias("component"), "queries")


def _moved_ranks(edges: DataFrame, ranks: DataFrame, old: DataFrame, share: str, base: float, damping: float,
                 step: float) -> DataFrame:
    """``old`` ranks moved by ``step`` times their distance to what the neighbours' ``ranks`` spread to them.

    The rank before the move is kept in ``old``.
    """
    node, neighbour = old.columns[0], ranks.columns[0]
    gains = edges.join(ranks.select(neighbour, "r"), on=neighbour).select(
        node, (F.col("r") * F.col(share)).alias("gain"), F.lit(None).cast("double").alias("old"))
    sums = gains.unionByName(old.select(node, F.lit(0.0).alias("gain"), F.col("r").alias("old"))).groupBy(node).agg(
        F.sum("gain").alias("gain"), F.max("old").alias("old"))
    target = F.lit(base) + F.lit(damping) * F.col("gain")
    return sums.select(node, (F.col("old") + F.lit(step) * (target - F.col("old"))).alias("r"), "old").checkpoint()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """Weighted PageRank over the undirected bipartite graph of ``edges``
    (``queryid, song, weight``), with uniform teleport.

    Every node spreads its rank over its edges in proportion to their weight.
    Iterates to the fixed point: songs take the ranks of their queries, then queries
    those of their songs, until no rank changes by more than ``tol`` of itself.
    Each move goes beyond its target by the factor that is best for a bipartite
    graph (successive over-relaxation), so about 25 rounds do where plain steps take 140.
    Returns ``kind, node, score`` with scores summing to 1.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    # Stored first: a join on a computed query id would hash the text of every log record to drop null ids.
    edges = edges.checkpoint()
    q_tot = edges.groupBy("queryid").agg(F.sum("weight").alias("wq"))
    s_tot = edges.groupBy("song").agg(F.sum("weight").alias("ws"))
    e = (edges.join(q_tot, on="queryid").join(s_tot, on="song")
         .select("queryid", "song", (F.col("weight") / F.col("wq")).alias("fq"),
                 (F.col("weight") / F.col("ws")).alias("fs"))).checkpoint()
    queries, songs = e.select("queryid").distinct().checkpoint(), e.select("song").distinct().checkpoint()
    n_nodes = max(queries.count() + songs.count(), 1)
    base = (1.0 - damping) / n_nodes
    step = 2.0 / (1.0 + math.sqrt(1.0 - damping * damping))
    qr, sr = (nodes.withColumn("r", F.lit(1.0 / n_nodes)) for nodes in (queries, songs))
    change = F.max(F.abs(F.col("r") - F.col("old")) / F.abs("r"))
    for _ in range(max_iter):
        sr = _moved_ranks(e, qr, sr, "fq", base, damping, step)
        qr = _moved_ranks(e, sr, qr, "fs", base, damping, step)
        if max(ranks.agg(change).first()[0] or 0.0 for ranks in (qr, sr)) < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    return qr.select(F.lit("query").alias("kind"), F.col("queryid").cast("bigint").alias("node"),
                     F.col("r").alias("score")).unionByName(
        sr.select(F.lit("song").alias("kind"), F.col("song").alias("node"), F.col("r").alias("score")))
