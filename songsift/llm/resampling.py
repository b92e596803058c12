"""Importance resampling: the documents that most resemble a target text collection.

Texts are reduced to hashed runs of words.  A bucket that is more frequent in the
target than in the corpus counts for a document, a rarer one against it, and
random noise turns the highest sums into a weighted draw without replacement.

The hash is CRC-32, taken of all runs at once.  A CRC is linear: it is the exclusive
or of what each byte contributes by its distance from the end, and of a constant for
the length.  So one table of contributions and one segmented reduction replace a call
per run.  Runs longer than the table are cut into blocks, which are folded together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.ordering import numbered
from songsift.llm.storage import stored
from songsift.llm.words import BLOCK_BYTES, texts

POLYNOMIAL = np.uint32(0xEDB88320)  # of CRC-32, lowest bit first
REACH = 64  # bytes from the end that the table of contributions covers
ALL_BITS = np.uint32(0xFFFFFFFF)


def _single_bytes() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ POLYNOMIAL, values >> 1)
    return values


SINGLE = _single_bytes()


def _pushed(values: np.ndarray, zeros: int) -> Iterator[np.ndarray]:
    """``values`` and what they become after 1, 2, ... ``zeros`` zero bytes."""
    yield values
    for _ in range(zeros):
        values = SINGLE[values & 0xFF] ^ (values >> 8)
        yield values


CONTRIBUTION = np.stack(list(_pushed(SINGLE, REACH - 1)))
START = np.concatenate(list(_pushed(np.array([ALL_BITS]), REACH - 1)))


def _through(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return tables[0][values & 0xFF] ^ tables[1][values >> 8 & 0xFF] ^ tables[2][values >> 16 & 0xFF] ^ tables[3][values >> 24]


def _pushed_blocks(values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Each value after as many blocks of ``REACH`` zero bytes; the distance doubles with each bit of ``blocks``."""
    if not blocks.any():
        return values
    quarters = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    *_, tables = _pushed(quarters, REACH)
    values = values.copy()
    while blocks.any():
        odd = (blocks & 1).astype(bool)
        values[odd] = _through(tables, values[odd])
        tables, blocks = _through(tables, tables), blocks >> 1
    return values


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start, start + 1, ...`` of each run, ``sizes`` of them, and where each run begins among them."""
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(sizes.sum()), first


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each run ``data[start:end]`` of bytes; runs may overlap but not be empty."""
    if not len(starts):
        return np.empty(0, dtype=np.uint32)
    sizes = ends - starts
    blocks = -(-sizes // REACH)
    after, first = _spread(np.zeros(len(sizes), dtype=np.int64), blocks)
    after = np.repeat(blocks, blocks) - 1 - after
    block_ends = np.repeat(ends, blocks) - after * REACH
    block_sizes = np.minimum(block_ends - np.repeat(starts, blocks), REACH)
    folded = np.empty(len(after), dtype=np.uint32)
    step = BLOCK_BYTES // REACH
    for a in range(0, len(after), step):
        part = slice(a, a + step)
        at, begins = _spread(block_ends[part] - block_sizes[part], block_sizes[part])
        left = np.repeat(block_ends[part], block_sizes[part]) - 1 - at
        folded[part] = np.bitwise_xor.reduceat(CONTRIBUTION[left, data[at]], begins)
    linear = np.bitwise_xor.reduceat(_pushed_blocks(folded, after), first)
    return linear ^ _pushed_blocks(START[sizes % REACH], sizes // REACH) ^ ALL_BITS


def _byte_classes() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.zeros(256, dtype=bool)
    word[48:58] = word[97:123] = word[128:] = True
    return lower, word


LOWER, IN_WORD = _byte_classes()


def _blocks(given: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about a megabyte together, with the number of the first one."""
    first, size = 0, 0
    for i, text in enumerate(given):
        size += len(text or b"")
        if size >= BLOCK_BYTES or i + 1 == len(given):
            yield first, [t or b"" for t in given[first:i + 1]]
            first, size = i + 1, 0


def run_buckets(found: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of up to ``longest`` words, and the number of words of each text.

    Words are letters a-z (A-Z lower-cased), digits and all characters beyond ASCII.
    """
    data = LOWER[np.frombuffer(b" ".join(found) + b" ", dtype=np.uint8)]
    inside = IN_WORD[data]
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1
    closes = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    text = np.searchsorted(np.cumsum(sizes), closes, side="right")
    inside[closes] = True  # one separator stays behind each word
    data[closes] = 32
    data = data[inside]
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends + 1)[:len(ends)]
    crcs, owners = [], []
    for n in range(1, min(longest, len(ends)) + 1):
        within = text[:len(text) - n + 1] == text[n - 1:]
        crcs.append(span_crcs(data, starts[:len(within)][within], ends[n - 1:][within]))
        owners.append(text[:len(within)][within])
    if not crcs:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.zeros(len(found), dtype=np.int64)
    return (np.concatenate(crcs).astype(np.int64) % buckets, np.concatenate(owners),
            np.bincount(text, minlength=len(found)))


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts; tasks send one number per bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, block in _blocks(texts(batch["text"])):
                total += np.bincount(run_buckets(block, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, dtype=np.int64)
    total[counted["bucket"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one run in each bucket adds to a document: 1000 times the log ratio of its shares, rounded down."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10000, seed: int = 2024,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to ``docs``.

    ``target`` holds the texts to resemble, in its column ``text_col``.  ``weight`` sums
    the gains of all runs of up to ``longest`` words; ``score`` adds Gumbel noise drawn
    from the id and ``seed``.  Null and empty texts have weight 0.  Documents without an id draw
    by their text, and repeated rows draw alike.  Columns of ``docs`` with the new names are
    replaced.  An empty corpus or target counts as one without any preference.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(column: pa.Array) -> pa.Array:
        given = texts(column)
        words, runs, weight = (np.zeros(len(given), dtype=np.int64) for _ in range(3))
        for first, block in _blocks(given):
            bucket, text, n = run_buckets(block, longest, buckets)
            part = slice(first, first + len(block))
            words[part] = n
            runs[part] = np.bincount(text, minlength=len(block))
            weight[part] = np.bincount(text, gains[bucket], minlength=len(block))
        return pa.StructArray.from_arrays([pa.array(c) for c in (words, runs, weight)], ["n_words", "n_features", "weight"])

    name = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("-"), F.col(text_col)), F.lit("-"))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    new = ("n_words", "n_features", "weight", "score")
    return (docs.select(*[c for c in docs.columns if c not in new], weigh(F.col(text_col).cast("string")).alias("_weighed"),
                        noise.alias("_noise"))
            .select(*[c for c in docs.columns if c not in new], "_weighed.*",
                    (F.col("_weighed.weight") + F.col("_noise")).alias("score")))


def draw_highest(scored: DataFrame, percent: int = 10, least_words: int = 20, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, ... for the highest scores, ``percent`` of all documents with ``least_words`` words; null for others.

    Ties go to the smaller id.  A column named ``rank`` is replaced.
    """
    short = F.col("n_words") < least_words
    placed = numbered(scored.drop("rank"), short, F.desc("score"), F.asc_nulls_last(id_col), name="rank")
    drawn = placed.where(~short).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))


def target_resampling(spark, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts, and the scores of all."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = importance_scores(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    kept = stored(scored.select("doc_id", "n_words", "n_features", "weight", "score"), "importance")
    return draw_highest(kept).select("doc_id", "n_features", "weight", "score", "rank")
