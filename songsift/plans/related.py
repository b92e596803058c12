"""Related queries: nearest neighbours among learned query vectors.

No step compares all pairs.  Vectors are sorted along the signs of random
hyperplanes, so similar ones come to lie close together, and only neighbours in
that order are compared, in blocks of fixed size.  Several orders with other
hyperplanes find what one misses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIRS = "queryid int, other int, similarity double"


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), dtype=np.float64)
    if not len(rows):
        return np.empty((0, 1))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _nearest_in_block(block: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` most similar others of each vector within one block, in the same sort order."""
    ids, order, rows = block["queryid"].to_numpy(), block["sort_order"].to_numpy(), _unit_rows(block["vector"])
    close = rows @ rows.T
    close[(ids[:, None] == ids) | (order[:, None] != order)] = -np.inf
    k = min(k, len(ids) - 1)
    found = np.argpartition(-close, k, axis=1)[:, :k] if k else np.empty((len(ids), 0), dtype=np.int64)
    at = np.repeat(np.arange(len(ids)), k)
    other = found.ravel()
    # summed per pair, so that a pair has the same similarity in both directions
    similarity = np.clip((rows[at] * rows[other]).sum(axis=1), -1, 1)
    real = close[at, other] > -np.inf
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[at][real], pa.int32()), pa.array(ids[other][real], pa.int32()), pa.array(similarity[real])],
        ["queryid", "other", "similarity"])


def nearest_queries(vectors: DataFrame, k: int = 10, orders: int = 8, block: int = 1024, planes: int = 48,
                    seed: int = 11) -> DataFrame:
    """For each ``queryid`` of ``vectors``, up to ``k`` others by cosine similarity, ranked from 1.

    The search is approximate: a neighbour is found if it comes within a block of
    ``block`` vectors in at least one of ``orders`` sort orders.  Work grows with the number of
    vectors times ``orders * block``, whatever their distribution.
    """
    width = vectors.select(F.size("vector")).first()
    hyperplanes = np.random.default_rng(seed).normal(size=(orders, planes, width[0] if width else 1))
    weights = 1 << np.arange(planes - 1, -1, -1, dtype=np.int64)

    def place(batches):
        for batch in batches:
            rows = _unit_rows(batch["vector"])
            for order, normals in enumerate(hyperplanes if batch.num_rows else ()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), order), pa.int32()), pa.array((rows @ normals.T > 0) @ weights),
                     batch["queryid"], batch["vector"]], ["sort_order", "signs", "queryid", "vector"])

    def compare(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            if batch is not None:
                waiting.append(batch)
            if waiting and (batch is None or sum(b.num_rows for b in waiting) >= block):
                table = pa.Table.from_batches(waiting)
                whole = table.num_rows if batch is None else table.num_rows // block * block
                for at in range(0, whole, block):
                    yield _nearest_in_block(table.slice(at, min(block, whole - at)), k)
                waiting = table.slice(whole).to_batches()

    placed = vectors.select("queryid", "vector").mapInArrow(
        place, f"sort_order int, signs long, queryid int, vector {vectors.schema['vector'].dataType.simpleString()}")
    found = (placed.repartitionByRange("sort_order", "signs", "queryid")
             .sortWithinPartitions("sort_order", "signs", "queryid").mapInArrow(compare, PAIRS))
    best = Window.partitionBy("queryid").orderBy(F.desc("similarity"), "other")
    # one shuffle by query serves both the duplicates and the ranking
    return (found.repartition("queryid").dropDuplicates(["queryid", "other"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("queryid", "other", "similarity", "rank"))


def shared_song_recall(related: DataFrame, weights: DataFrame, k: int = 10, one_in: int = 1) -> float:
    """Mean share of a query's best partners by shared songs that ``related`` lists, over one in ``one_in`` queries.

    A listed pair is right if it shares at least as many songs as the query's ``k``-th
    best partner (its last, if it has fewer).  Queries that share no song with another are left out.
    """
    songs = weights.select("queryid", "id")
    asked = songs.where(F.pmod(F.xxhash64("queryid"), F.lit(one_in)) == 0)
    shared = (asked.join(songs.withColumnRenamed("queryid", "other"), "id").where("queryid != other")
              .groupBy("queryid", "other").agg(F.count("*").alias("shared")))
    ranked = shared.withColumn("place", F.row_number().over(Window.partitionBy("queryid").orderBy(F.desc("shared"))))
    bar = ranked.where(F.col("place") <= k).groupBy("queryid").agg(F.min("shared").alias("least"), F.count("*").alias("partners"))
    right = (related.join(shared, ["queryid", "other"]).join(bar.select("queryid", "least"), "queryid")
             .where("shared >= least").groupBy("queryid").agg(F.count("*").alias("right")))
    return bar.join(right, "queryid", "left").agg(
        F.avg(F.coalesce("right", F.lit(0)) / F.col("partners"))).first()[0] or 0.0
