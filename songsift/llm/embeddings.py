"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

Each table cuts the space with random hyperplanes; the sides on which a vector
lies are its signature.  Two vectors at an angle a fall on the same side of one
plane with probability 1 - a / pi, which fixes how many tables find a pair at the
threshold with the wanted recall.  Only vectors that share a bucket (table,
signature and label) are compared, and their cosine is computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from songsift.llm.components import connected_components
from songsift.llm.storage import stored

BUCKET = ["label", "size", "table", "signature"]
DEALT = pa.schema([("label", pa.string()), ("size", pa.int32()), ("table", pa.int32()), ("signature", pa.int64()),
                   ("id", pa.int64()), ("copies", pa.int64()), ("signatures", pa.list_(pa.int64())),
                   ("vector", pa.list_(pa.float64()))])


def plan_tables(largest_label: int, threshold: float, recall: float, bucket: int) -> tuple[int, int]:
    """Hyperplanes per table so that buckets of the largest label hold about ``bucket`` rows, and the tables needed."""
    planes = max(1, min(60, math.ceil(math.log2(max(largest_label, 1) / bucket + 1))))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _linked_rows(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each vector of a bucket: links not seen in an earlier table, and the first vector it is connected to."""
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    part = block["part"].to_numpy()
    vectors = np.stack(block["vector"].to_numpy())
    signatures = np.stack(block["signatures"].to_numpy())
    table, halves = int(block["table"].iloc[0]), block["low"].iloc[0] != block["high"].iloc[0]
    near = np.zeros((len(ids), len(ids)), dtype=bool)
    links = np.zeros(len(ids), dtype=np.int64)
    for at in range(0, len(ids), 512):
        close = vectors[at:at + 512] @ vectors.T >= threshold
        close[np.arange(len(close)), np.arange(at, at + len(close))] = False
        if halves:
            close &= part[at:at + 512, None] != part
        near[at:at + 512] = close
        a, b = np.nonzero(close)
        new = ~(signatures[a + at, :table] == signatures[b, :table]).any(axis=1)
        links[at:at + len(close)] = np.bincount(a[new], weights=copies[b[new]], minlength=len(close))
    first, left = ids.copy(), np.flatnonzero(near.any(axis=1))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            linked = near[queue.pop()][left]
            found, left = left[linked], left[~linked]
            first[found] = ids[root]
            queue += found.tolist()
    return pd.DataFrame({"id": ids, "links": links, "first": first})


def cosine_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  threshold: float = 0.93, recall: float = 0.999, bucket: int = 2048, seed: int = 11) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group what is linked.

    Returns one row per vector: the id, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable through links, its own included)
    and ``kept`` (whether it is that vector).  Vectors that are null, all zero, or
    hold null or non-finite values, and vectors without a label, link with nothing.
    So do vectors of different length.  Repeated rows count as vectors of their own.

    Each pair at the threshold is found with probability ``recall``, closer ones
    with a higher one; no pair below it is linked.  Equal vectors are merged
    first.  A bucket over twice the planned size is cut into parts that are
    compared pair by pair in separate tasks, so none of its pairs is skipped.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), values.alias("vector"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    different = stored(rows.where(usable).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    largest = different.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = plan_tables(largest, threshold, recall, bucket)

    def deal(batches):
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                out = {name: [] for name in DEALT.names}
                for label, vector, id_, copies in zip(*(part[c].to_pylist() for c in ("label", "vector", "id", "copies"))):
                    v = np.array(vector)
                    v /= np.abs(v).max()
                    v /= np.sqrt(v @ v)
                    if len(v) not in normals:
                        normals[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * planes, len(v)))
                    sides = (normals[len(v)] @ v > 0).reshape(tables, planes)
                    signatures = sides @ (1 << np.arange(planes, dtype=np.int64))
                    for t, signature in enumerate(signatures.tolist()):
                        for name, value in zip(DEALT.names, (label, len(v), t, signature, id_, copies, signatures, v)):
                            out[name].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=DEALT)

    dealt = (different.select(F.col("label").cast("string").alias("label"), "vector", "id", "copies")
             .mapInArrow(deal, from_arrow_schema(DEALT)))
    large = stored(dealt.groupBy(*BUCKET).count().where(F.col("count") > 2 * bucket)
                   .select(*BUCKET, F.ceil(F.col("count") / bucket).cast("int").alias("parts")), "large-buckets")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    compared = (dealt.join(large, BUCKET, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                .withColumn("part", part).withColumn("other", F.explode(others))
                .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
                .groupBy(*BUCKET, "low", "high")
                .applyInPandas(lambda block: _linked_rows(block, threshold), "id long, links long, first long"))
    compared = stored(compared, "linked-vectors")
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.where("first != id"), "id", "first")
    merged = (different.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return rows.join(merged, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_near_dedup(spark, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return cosine_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
