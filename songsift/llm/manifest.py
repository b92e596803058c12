"""A Merkle manifest: one hash that vouches for every row of a dataset, and short proofs for single rows.

Rows are leaves, one tree per group, and the roots of the groups form a last tree.
A tree is built in aligned segments: each takes a fixed number of neighbouring nodes
and appends every node to its log when it is complete, children before their parent.
The roots of the segments are the leaves of the next layer, so layers stay few.
The place of a node in a log follows from the sizes of the subtrees before it, so
the siblings that prove a leaf are read from the log without any search.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.llm.ordering import numbered
from songsift.llm.storage import stored

DIGEST = 64  # characters of a digest in hexadecimal
PROOF = "array<struct<before string, after string>>"


def joined_hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree_height(leaves: int, arity: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // arity), height + 1
    return height


def append_log(leaves: list[str], arity: int, height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete; the root is last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == arity:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(joined_hash(run), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_places(level: int, nodes: np.ndarray, leaves: int, arity: int, height: int) -> np.ndarray:
    """Where the log holds the given nodes of one level.

    Before a node come, on its own level and those below, all nodes up to its own
    last descendant, and on the levels above, those that were complete before its first one.
    """
    place = np.full(len(nodes), -1, dtype=np.int64)
    for below in range(level + 1):
        place += np.minimum((nodes + 1) * arity ** (level - below), -(-leaves // arity ** below))
    for above in range(level + 1, height + 1):
        place += nodes // arity ** (above - level)
    return place


def _siblings(log: str, leaves: int, arity: int, height: int, upper: list[dict]) -> pa.Array:
    """The proof of each leaf: what stands before and after its ancestor on every level, from the leaf up."""
    before, after, used = [], [], []
    for level in range(height):
        count = -(-leaves // arity ** level)
        at = log_places(level, np.arange(count), leaves, arity, height)
        nodes = [log[p * DIGEST:(p + 1) * DIGEST] for p in at.tolist()]
        used.append(len(before) + np.arange(leaves) // arity ** level)
        for i in range(count):
            first = i - i % arity
            before.append("".join(nodes[first:i]))
            after.append("".join(nodes[i + 1:first + arity]))
    for step in upper:
        used.append(np.full(leaves, len(before)))
        before.append(step["before"])
        after.append(step["after"])
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    rows = np.stack(used, axis=1).ravel() if used else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * len(used), pa.int32()), steps.take(pa.array(rows)))


def _segments(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """One row per segment of ``nodes`` (``tree``, ``place``, ``digest``, ``tree_size``): its log and its number of leaves."""
    span = arity ** levels

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["tree_size"][0].as_py()
        height = levels if size > span else tree_height(size, arity)
        log = append_log(table["digest"].to_pylist(), arity, height)
        return pa.table({"tree": table["tree"][:1], "segment": pa.array([table["place"][0].as_py() // span]),
                         "leaves": pa.array([table.num_rows]), "height": pa.array([height], pa.int32()),
                         "digest": pa.array([log[-1]]), "log": pa.array(["".join(log)]),
                         "tree_size": pa.array([-(-size // span)])})

    return stored(nodes.select("tree", "place", "digest", "tree_size")
                  .groupBy("tree", F.floor(F.col("place") / span).alias("segment"))
                  .applyInArrow(build, "tree long, segment long, leaves long, height int, digest string, log string, tree_size long"),
                  "merkle-log")


def _layers(nodes: DataFrame, largest: int, arity: int, levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """The nodes and segments of each layer, up to the one whose segments are whole trees."""
    layers = []
    while True:
        segments = _segments(nodes, arity, levels)
        layers.append((nodes, segments))
        if largest <= arity ** levels:
            return layers
        largest = -(-largest // arity ** levels)
        nodes = segments.select("tree", F.col("segment").alias("place"), "digest", "tree_size")


def _proven(nodes: DataFrame, segments: DataFrame, upper: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add ``proof`` to ``nodes``; ``upper`` has the proof of each segment's root by ``tree`` and ``segment``."""
    span = arity ** levels
    kept = [c for c in nodes.columns]
    dealt = nodes.withColumn("segment", F.floor(F.col("place") / span))

    def extract(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        if not rows.num_rows:
            return rows.select(kept).append_column("proof", pa.array([], pa.list_(pa.struct(
                [("before", pa.string()), ("after", pa.string())]))))
        segment = found.to_pylist()[0]
        proofs = _siblings(segment["log"], segment["leaves"], arity, segment["height"], segment["proof"])
        return rows.select(kept).append_column("proof", proofs)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    logs = segments.select("tree", "segment", "leaves", "height", "log").join(upper, ["tree", "segment"])
    return dealt.groupBy("tree", "segment").cogroup(logs.groupBy("tree", "segment")).applyInArrow(
        extract, f"{schema}, proof {PROOF}")


def _prove_down(layers: list[tuple[DataFrame, DataFrame]], upper: DataFrame, arity: int, levels: int) -> DataFrame:
    """The nodes of the lowest layer with their whole proofs; ``upper`` proves the root of each ``tree``."""
    upper = upper.withColumn("segment", F.lit(0).cast("long"))
    for nodes, segments in reversed(layers):
        proven = _proven(nodes, segments, upper, arity, levels)
        upper = proven.select("tree", F.col("place").alias("segment"), "proof")
    return proven


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null is ``-``."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value)))
    return F.sha2(F.concat(*fields), 256)


def merkle_manifest(docs: DataFrame, leaf: Column, group_col: str = "lang", order_col: str = "doc_id",
                    arity: int = 8, levels: int = 4) -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to ``docs``.

    ``leaf`` gives the digest of a row.  Leaves of one group are ordered by ``order_col``
    (null first, repeated values by digest); every ``arity`` neighbouring nodes are hashed together until one remains, the
    ``subroot``.  Subroots in the order of their groups (null first, then by bytes) give ``root`` in the same way.
    ``proof`` lists, from the leaf up, the joined digests before and after its ancestor.  No rows give no rows.
    Columns of ``docs`` with the new names are replaced.  A segment holds ``arity ** levels`` nodes, however large its group is.
    """
    rest = [c for c in docs.columns if c not in ("leaf", "subroot", "root", "proof")]
    row = docs.select(F.col(group_col).alias("group"), F.col(order_col).alias("at"), leaf.alias("digest"),
                      F.struct(*rest).alias("row"))
    placed = numbered(row, "group", "at", "digest", name="overall")
    groups = numbered(placed.groupBy("group").agg(F.min("overall").alias("tree"), F.count("*").alias("tree_size")),
                      "tree", name="group_place")
    largest, count = groups.agg(F.max("tree_size"), F.count("*")).first()
    leaves = (placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
              .select("tree", (F.col("overall") - F.col("tree")).alias("place"), "digest", "tree_size", "row"))
    layers = _layers(leaves, largest or 0, arity, levels)
    subroots = layers[-1][1].select("tree", F.col("digest").alias("subroot"))
    tops = groups.select("tree", "group_place").join(subroots, "tree").select(
        F.lit(-1).cast("long").alias("tree"), F.col("group_place").alias("place"), F.col("subroot").alias("digest"),
        F.lit(count).cast("long").alias("tree_size"), F.col("tree").alias("of_tree"))
    top_layers = _layers(tops, count, arity, levels)
    root = top_layers[-1][1].first()
    nothing = docs.sparkSession.createDataFrame([(-1, [])], f"tree long, proof {PROOF}")
    upper = _prove_down(top_layers, nothing, arity, levels).select(
        F.col("of_tree").alias("tree"), F.col("digest").alias("subroot"), "proof")
    upper = stored(upper, "merkle-subroots")
    proven = _prove_down(layers, upper.select("tree", "proof"), arity, levels)
    return proven.join(upper.select("tree", "subroot"), "tree").select(
        *[F.col("row")[c].alias(c) for c in rest], F.col("digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf and its proof; a row is unchanged if this is the manifest's root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def dataset_manifest(spark, root: str) -> DataFrame:
    """Manifest of all documents by language, and whether it notices that a third of the texts were lower-cased."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    digest = lambda text: leaf_digest("doc_id", "source", "lang", "n_chars", text)
    rows = docs.select("doc_id", "lang", digest("text").alias("original"), digest(altered).alias("presented"))
    folded = merkle_manifest(rows, F.col("original")).withColumn("folded_root", folded_root("presented"))
    return folded.select("doc_id", "leaf", "subroot", "root", siblings_digest().alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
