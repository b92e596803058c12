"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints are searched with trees over the Hamming distance.  A tree node
holds a vantage point and a radius; fingerprints within the radius go to its
inner branch, others to the outer one, and the triangle inequality tells which
of the others lie so near the boundary that they must be in the inner branch
as well.  Any two fingerprints within reach then share a leaf.

Two fingerprints that differ in few bits differ in at most half as many in one
of their halves, so there is one tree for each half: distances over 32 bits with
a slack of one bit separate far better than over 64 bits with a slack of three.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.components import connected_components
from songsift.llm.storage import stored
from songsift.llm.words import single_spaced, texts

HALVES = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
WHOLE = 0xFFFFFFFFFFFFFFFF
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 values."""
    spaced = single_spaced(text).lower()
    if not spaced:
        return 0
    gaps = np.flatnonzero(np.frombuffer(spaced, dtype=np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(spaced)][min(shingle, len(starts)) - 1:]
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = b"".join([digest(spaced[a:b], seed) for a, b in zip(starts[at:at + SHINGLES_AT_ONCE],
                                                                     ends[at:at + SHINGLES_AT_ONCE])])
        votes += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def _distances(values: np.ndarray, point: int, mask: int) -> np.ndarray:
    return np.bitwise_count((values ^ np.uint64(point)) & np.uint64(mask))


def _split(values: np.ndarray, choices: list[tuple[int, int]], rng: np.random.Generator):
    """The vantage point, mask, slack and radius that leave the smallest larger branch, or None if none helps."""
    best, found = 0.9 * len(values), None
    for mask, slack in choices:
        for point in rng.choice(values, 4).tolist():
            at_distance = np.bincount(_distances(values, point, mask), minlength=66)
            within = np.cumsum(at_distance)
            for radius in range(64):
                larger = max(within[min(radius + slack, 65)], len(values) - within[radius])
                if larger < best:
                    best, found = larger, (point, mask, slack, radius)
        if found:
            return found
    return None


def _leaves(values: np.ndarray, choices: list[tuple[int, int]], size: int, seed: int = 7) -> list[np.ndarray]:
    """Row numbers of each leaf of a tree over ``values``, where leaves hold up to ``size`` rows if they can be split."""
    rng = np.random.default_rng(seed)
    open_, done = [np.arange(len(values))], []
    while open_:
        rows = open_.pop()
        node = _split(values[rows], choices, rng) if len(rows) > size else None
        if node is None:
            done.append(rows)
            continue
        point, mask, slack, radius = node
        d = _distances(values[rows], point, mask)
        open_ += [rows[d <= radius + slack], rows[d > radius]]
    return done


def _tree(sample: np.ndarray, choices: list[tuple[int, int]], size: int, seed: int = 7) -> list[tuple]:
    """Nodes ``(point, mask, slack, radius, inner, outer)``; a leaf is None."""
    rng, nodes, open_ = np.random.default_rng(seed), [None], [(0, sample)]
    while open_:
        at, values = open_.pop()
        node = _split(values, choices, rng) if len(values) > size else None
        if node:
            point, mask, slack, radius = node
            d = _distances(values, point, mask)
            nodes[at] = (*node, len(nodes), len(nodes) + 1)
            open_ += [(len(nodes), values[d <= radius + slack]), (len(nodes) + 1, values[d > radius])]
            nodes += [None, None]
    return nodes


def _routed(values: np.ndarray, nodes: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaves they belong to; rows near a boundary belong to several."""
    rows, leaves, open_ = [], [], [(0, np.arange(len(values)))]
    while open_:
        at, here = open_.pop()
        if nodes[at] is None:
            rows.append(here)
            leaves.append(np.full(len(here), at))
            continue
        point, mask, slack, radius, inner, outer = nodes[at]
        d = _distances(values[here], point, mask)
        open_ += [(inner, here[d <= radius + slack]), (outer, here[d > radius])]
    return np.concatenate(rows), np.concatenate(leaves)


def _stars(values: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links ``(member, first member)`` that connect what is linked among ``values``, without listing all pairs."""
    near = np.zeros(len(values), dtype=bool)
    for at in range(0, len(values), 256):
        near[at:at + 256] = (np.bitwise_count(values[at:at + 256, None] ^ values) <= max_bits).sum(axis=1) > 1
    left, links = np.flatnonzero(near), []
    while len(left):
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            linked = np.bitwise_count(values[left] ^ values[queue.pop()]) <= max_bits
            found, left = left[linked], left[~linked]
            links += [(int(ids[x]), int(ids[first])) for x in found]
            queue += found.tolist()
    return links


def hamming_links(points: DataFrame, max_bits: int = 3, sample: int = 20000, leaf: int = 4096) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``points`` holds one row per different ``fingerprint`` (64 bits as a long)
    with an ``id``.  Returns ``a`` and ``b`` (ids): enough links that two
    fingerprints are connected exactly if steps of at most ``max_bits`` lead from
    one to the other.  The upper levels of the trees are planned from a random
    sample of about ``sample`` fingerprints, and aim at ``leaf`` of all
    fingerprints per shard; every fingerprint is then dealt to its shards, where
    the trees go on.  Which links are found does not depend on the sample.
    """
    n = points.count()
    share = min(1.0, sample / max(n, 1))
    chosen = points.where(F.xxhash64("fingerprint", F.lit("tree")) / 2.0 ** 64 + 0.5 <= share).select("fingerprint")
    chosen = np.sort(np.array([r[0] for r in chosen.collect()], dtype=np.int64)).view(np.uint64)
    choices = [[(half, max_bits // 2), (WHOLE, max_bits)] for half in HALVES]
    trees = [_tree(chosen, c, max(16, int(leaf * share))) for c in choices]

    def deal(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for t, nodes in enumerate(trees):
                rows, leaves = _routed(values, nodes)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves * len(trees) + t, pa.int64()), taken["id"], taken["fingerprint"]],
                    ["shard", "id", "fingerprint"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values, ids = shard["fingerprint"].to_numpy().view(np.uint64), shard["id"].to_numpy()
        links = []
        for rows in _leaves(values, choices[int(shard["shard"].iloc[0]) % len(trees)], 128):
            links += _stars(values[rows], ids[rows], max_bits)
        return pd.DataFrame(sorted(set(links)), columns=["a", "b"], dtype="int64")

    return (points.select("id", "fingerprint").mapInArrow(deal, "shard long, id long, fingerprint long")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns one row per document: the id, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id in its group (its own if it is
    alone).  Texts are lower-cased (A-Z) and cut into shingles of ``shingle``
    words; shorter texts are one shingle.  Null and empty texts have the
    fingerprint zero and are grouped like any other.  Repeated rows stay; a null
    id stays null and never names a group that has another id.

    Equal fingerprints are merged before the search, so copies cost one row.
    """
    def prints(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in texts(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fingerprint"])

    marked = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(prints, "id long, fingerprint long"), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "points")
    groups = connected_components(hamming_links(points.where("id IS NOT NULL"), max_bits))
    named = (points.join(groups, points["id"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_near_dedup(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
