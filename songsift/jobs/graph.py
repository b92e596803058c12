"""Graph jobs over the query-song graph of the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songsift.plans import graph
from songsift.sources.tables import read_action_log


def query_song_components(spark: SparkSession, root: str) -> DataFrame:
    """Component (smallest query id) and size of every query id connected through songs."""
    return graph.query_components(graph.query_song_edges(read_action_log(spark, root)))


def song_query_pagerank(spark: SparkSession, root: str, damping: float = 0.85,
                        tol: float = 1e-10) -> DataFrame:
    """PageRank of every query id and song of the weighted query-song graph."""
    edges = graph.query_song_edges(read_action_log(spark, root), weighted=True)
    return graph.pagerank(edges, damping, tol)
