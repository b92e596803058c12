"""Benchmark items that occur in documents, edits included.

The search follows the CGK embedding: a random walk copies a sequence of words
into a longer one, and pauses on a word or moves on by a random bit for each
step and word.  Two sequences that differ by few edits fall back into step, so
their walks agree in most places.  A few sampled places are a bucket key, and
enough repetitions with other random bits bring near items and windows together.
Every pair from a common bucket is then checked by its exact edit distance.

Walks are only needed where an item can be: an item of n words with k edits keeps
a run of at least (n - k) / (k + 1) words unchanged.  Windows are laid where the
document shares such a run with an item, which misses nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from songsift.llm.words import mixed, run_hashes, single_spaced, texts, word_hashes

BLOCK_WORDS = 1 << 18
MATCHES = pa.schema([("doc", pa.int64()), ("item", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()),
                     ("start_word", pa.int64()), ("end_word", pa.int64())])


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes(single_spaced(text).lower())


def edit_span(item: list, passage: list) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into any part of ``passage``, and where that part starts and ends."""
    above = [(0, j) for j in range(len(passage) + 1)]
    for i, word in enumerate(item, 1):
        row = [(i, 0)]
        for j, other in enumerate(passage, 1):
            diagonal, up, left = above[j - 1], above[j], row[-1]
            best = min((diagonal[0] + (word != other), diagonal[1]), (up[0] + 1, up[1]), (left[0] + 1, left[1]))
            row.append(best)
        above = row
    end = min(range(len(above)), key=lambda j: (above[j][0], j))
    return above[end][0], above[end][1], end


class ItemIndex:
    """Bucket keys of benchmark items under all repetitions, and the word runs that place windows."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, repetitions: int, places: int, least_words: int):
        self.least_repetitions, self.places = repetitions, places
        words = [(i, _words(t)) for i, t in items]
        self.items = [(i, w) for i, w in words if len(w) >= max(1, least_words)]
        self.edits = [int((1 - similarity) * len(w) + 1e-9) for _, w in self.items]
        runs: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for (_, w), k in zip(self.items, self.edits):
            length = math.ceil((len(w) - k) / (k + 1))
            at = np.arange(len(w) - length + 1)
            runs.setdefault(length, []).append((run_hashes(w, at, at + length), at, np.full(len(at), len(w))))
        self.runs = {}
        for length, found in runs.items():
            hashes, at, size = (np.concatenate(x) for x in zip(*found))
            _, first = np.unique(np.stack([hashes, at.astype(np.uint64), size.astype(np.uint64)]), axis=1, return_index=True)
            order = first[np.argsort(hashes[first], kind="stable")]
            self.runs[length] = hashes[order], at[order], size[order]
        self.known = {}
        for length, (hashes, _, _) in self.runs.items():
            self.known[length] = np.zeros(1 << 20, dtype=bool)
            self.known[length][hashes >> np.uint64(44)] = True
        self.buckets: dict[int, list[int]] = {}
        for n in {len(w) for _, w in self.items}:
            same = [k for k, (_, w) in enumerate(self.items) if len(w) == n]
            for k, keys in zip(same, self.keys(np.stack([self.items[k][1] for k in same]))):
                for key in set(keys.tolist()):
                    self.buckets.setdefault(key, []).append(k)

    def repetitions(self, n: int) -> int:
        """How often items of ``n`` words are embedded: walks over long ones part more often, so more are needed."""
        return math.ceil(self.least_repetitions * max(1.0, n / 60) ** 0.75)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """One bucket key per window and repetition, for windows of equal length."""
        count, n = windows.shape
        repetitions = self.repetitions(n)
        padded = np.column_stack([windows, np.zeros(count, dtype=np.uint64)])
        rng = np.random.default_rng([repetitions, n])
        places = np.argsort(rng.random((repetitions, 2 * n)), axis=1)[:, :self.places]
        sampled = np.zeros((2 * n, repetitions), dtype=bool)
        sampled[places.T, np.arange(repetitions)] = True
        steps = rng.integers(0, 1 << 63, (2 * n, repetitions), dtype=np.uint64)
        row = np.arange(count)[:, None]
        at = np.zeros((count, repetitions), dtype=np.int64)
        keys = np.broadcast_to(np.arange(repetitions, dtype=np.uint64) * np.uint64(1 << 32) + np.uint64(n), at.shape).copy()
        for j in range(int(places.max()) + 1):
            word = padded[row, at]
            here = sampled[j]
            if here.any():
                keys[:, here] = mixed(keys[:, here] ^ word[:, here]) + np.uint64(j)
            at = np.minimum(at + (mixed(word ^ steps[j]) & np.uint64(1)).astype(np.int64), n)
        return keys

    def windows(self, words: np.ndarray, document: np.ndarray) -> dict[int, np.ndarray]:
        """Starts and documents of the windows to look at, by window length."""
        found: dict[int, list[np.ndarray]] = {}
        for length, (hashes, offset, size) in self.runs.items():
            if len(words) < length:
                continue
            at = np.arange(len(words) - length + 1)
            here = run_hashes(words, at, at + length)
            hit = np.flatnonzero(self.known[length][here >> np.uint64(44)])
            low = np.searchsorted(hashes, here[hit])
            sure = hashes[np.minimum(low, len(hashes) - 1)] == here[hit]
            hit, low = hit[sure], low[sure]
            many = np.searchsorted(hashes, here[hit], side="right") - low
            entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            start, inside = np.repeat(hit, many) - offset[entry], document[np.repeat(hit, many)]
            for n in set(size[entry].tolist()):
                found.setdefault(n, []).append(np.column_stack([start, inside])[size[entry] == n])
        return {n: np.unique(np.concatenate(s), axis=0) for n, s in found.items()}

    def matches(self, texts_: list[np.ndarray]) -> list[tuple[int, int, int, int, int, int]]:
        """The nearest place of each item in each document.

        Gives the document's number, item, edits, item length, first word and the word after the last.
        """
        gap = np.zeros(1, dtype=np.uint64)
        words = np.concatenate([x for t in texts_ for x in (t, gap)])
        sizes = np.array([len(t) + 1 for t in texts_])
        document, begins = np.repeat(np.arange(len(texts_)), sizes), np.cumsum(sizes) - sizes
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for n, found in self.windows(words, document).items():
            for at in range(0, len(found), 1024):
                starts, inside = found[at:at + 1024].T
                places = np.clip(starts[:, None] + np.arange(n), 0, len(words) - 1)
                windows = np.where(document[places] == inside[:, None], words[places], np.uint64(0))
                for start, d, keys in zip((starts - begins[inside]).tolist(), inside.tolist(), self.keys(windows).tolist()):
                    for k in {k for key in keys for k in self.buckets.get(key, ())}:
                        if (d, k) in best and best[d, k][0] == 0:
                            continue
                        low, high = max(0, start - self.edits[k]), start + n + self.edits[k]
                        edits, a, b = edit_span(self.items[k][1].tolist(), texts_[d][low:high].tolist())
                        if edits <= self.edits[k]:
                            best[d, k] = min(best.get((d, k), (edits, low + a, low + b)), (edits, low + a, low + b))
        return [(d, self.items[k][0], edits, len(self.items[k][1]), start, end)
                for (d, k), (edits, start, end) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
                      repetitions: int = 24, places: int = 2, least_words: int = 1,
                      block_bytes: int = 32 << 20) -> DataFrame:
    """Find benchmark items in documents, up to ``1 - similarity`` word edits per item word.

    Returns one row per document and item found: both ids, ``edits``,
    ``similarity`` and the span ``start_word`` to ``end_word`` (exclusive) of the
    nearest place.  Case (A-Z) and white space don't matter.  Items of up to four words are
    found as they stand, longer ones with edits.  ``repetitions`` holds for items of up to 60 words
    and is raised for longer ones.  Null and empty texts
    match nothing, nor do items of fewer than ``least_words`` words.  Repeated rows
    are searched each; of equal items each is reported.

    The benchmark is shipped to all tasks in blocks of about ``block_bytes`` of
    text, however large it is; documents are read once per block.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))

    def searched(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(
            ItemIndex([(r["item"], r["text"].encode()) for r in part], similarity, repetitions, places, least_words))

        def search(batches):
            for batch in batches:
                ids, given = batch["doc"].to_pylist(), texts(batch["text"])
                found, block, size = [], [], 0
                for i, text in enumerate(given):
                    block.append(_words(text))
                    size += len(block[-1])
                    if size > BLOCK_WORDS or i + 1 == len(given):
                        first = i + 1 - len(block)
                        found += [(ids[first + d], *match) for d, *match in index.value.matches(block)]
                        block, size = [], 0
                columns = zip(*found) if found else [[]] * len(MATCHES)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MATCHES)], schema=MATCHES)

        return rows.mapInArrow(search, from_arrow_schema(MATCHES))

    result = searched(0)
    for block in range(1, blocks):
        result = result.unionByName(searched(block))
    return result.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "edits",
                         (1 - F.col("edits") / F.col("item_words")).alias("similarity"), "start_word", "end_word")


def benchmark_contamination(spark, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
