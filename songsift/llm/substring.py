"""Removal of word passages that occur more than once in a corpus.

A passage is ``window`` consecutive words of one document.  Windows that occur
anywhere else are found level by level: a window can only be repeated if its
shorter windows are, so lengths double until they reach ``window``, and each
level looks only at windows that survived the level before.  On the levels
below the last, a window is represented by the smallest hash among its shorter
windows: two equal windows choose the same one, so few hashes need comparing
and none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.words import corpus_word_hashes, distinct, run_hashes, single_spaced, texts


def level_lengths(window: int, shortest: int) -> list[int]:
    """Window lengths in words, about doubling, the last one being ``window``."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class _Windows:
    """Hashes of all windows in a pack of documents."""

    def __init__(self, spaced: list[bytes], window: int):
        self.words, self.counts = corpus_word_hashes(spaced)
        self.window = window
        self.document = np.repeat(np.arange(len(spaced)), self.counts)
        self.starts = self._whole(window)

    def _whole(self, length: int) -> np.ndarray:
        """Starts of the windows that lie within one document."""
        if len(self.words) < length:
            return np.empty(0, dtype=np.int64)
        last = len(self.words) - length + 1
        return np.flatnonzero(self.document[:last] == self.document[length - 1:])

    def level(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words, and for each long window its representative."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
        at = np.arange(len(self.words) - length + 1)
        hashes = run_hashes(self.words, at, at + length)
        return hashes[self._whole(length)], _sliding_min(hashes, self.window - length + 1)[self.starts]


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return distinct(np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64))[0]


def _asked(pack: int, windows: _Windows, length: int, alive: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the hashes to compare: those seen once in this pack, and those seen more often."""
    every, representative = windows.level(length)
    found, seen = distinct(every)
    wanted = distinct(representative[alive])[0]
    often = seen[np.searchsorted(found, wanted)] > 1 if len(wanted) else np.empty(0, dtype=bool)
    bucket = (wanted >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # ascending, as the hashes are
    used, sizes = distinct(bucket)
    ends = np.cumsum(sizes)
    parts = [(wanted[a:b], often[a:b]) for a, b in zip(ends - sizes, ends)]
    return pa.table({
        "bucket": pa.array(used.astype(np.int64)),
        "pack": pa.array([pack] * len(used), pa.int64()),
        "once": pa.array([h[~o].tobytes() for h, o in parts], pa.binary()),
        "often": pa.array([h[o].tobytes() for h, o in parts], pa.binary()),
    })


ASKED = "bucket long, pack long, once binary, often binary"
ANSWERED = "pack long, repeated binary"


def _answer(table: pa.Table) -> pa.Table:
    """Tell every pack which of its hashes occur at two places or more."""
    rows = [np.frombuffer(a + b, dtype=np.uint64)
            for a, b in zip(table["once"].to_pylist(), table["often"].to_pylist())]
    found, packs = distinct(np.concatenate(rows))
    repeated = found[(packs > 1) | _member(found, _unpacked(table["often"]))]
    return pa.table({"pack": table["pack"].cast(pa.int64()),
                     "repeated": pa.array([h[_member(h, repeated)].tobytes() for h in rows], pa.binary())})


def _pack_of(table: pa.Table) -> int:
    return table["pack"][0].as_py()


def _covered(windows: _Windows, repeated_starts: np.ndarray) -> np.ndarray:
    """Whether each word lies in a repeated window."""
    edges = np.zeros(len(windows.words) + 1, dtype=np.int64)
    edges[repeated_starts] += 1
    edges[repeated_starts + windows.window] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35, shortest: int = 9, keep_spacing: bool = True) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also starts anywhere else.

    All copies of a passage go, those within one document included.  Returns
    the columns of ``docs`` with the remaining text in ``text_col``, followed by
    ``n_words`` and ``n_removed``.  A document that loses nothing keeps its text
    as it was unless ``keep_spacing`` is off; in others the remaining words are
    joined by one space.  Null,
    empty and short texts lose nothing (null: no words).  Repeated rows count
    as documents of their own, so long ones remove each other.  Columns of
    ``docs`` named like the new ones are replaced.

    Documents are dealt to packs once; every level sends one hash list per pack
    and bucket, so a passage that many documents share costs one hash per pack.
    Windows are told apart by 64-bit hashes on every level.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs, buckets = 2 * partitions, partitions
    lengths = level_lengths(window, shortest)
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    packed = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(packs)).alias("pack"),
                         F.col(text_col).cast("string").alias("text"), F.struct(*others).alias("others"))
    texts_only = packed.select("pack", "text", "others")

    def first_level(table: pa.Table) -> pa.Table:
        windows = _Windows([single_spaced(t) for t in texts(table["text"])], window)
        return _asked(_pack_of(table), windows, lengths[0], np.ones(len(windows.starts), dtype=bool), buckets)

    def next_level(before: int, length: int):
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            repeated = _unpacked(answers["repeated"])
            if not table.num_rows or not len(repeated):
                return pa.table({"bucket": pa.array([], pa.int64()), "pack": pa.array([], pa.int64()),
                                 "once": pa.array([], pa.binary()), "often": pa.array([], pa.binary())})
            windows = _Windows([single_spaced(t) for t in texts(table["text"])], window)
            alive = _member(windows.level(before)[1], repeated)
            return _asked(_pack_of(table), windows, length, alive, buckets)
        return ask

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        spaced = [single_spaced(t) for t in texts(table["text"])]
        windows = _Windows(spaced, window)
        starts = windows.starts[_member(windows.level(window)[1], _unpacked(answers["repeated"]))]
        gone = _covered(windows, starts)
        ends = np.cumsum(windows.counts)
        kept = table["text"].to_pylist() if keep_spacing else [t.decode() for t in spaced]
        removed = np.zeros(len(spaced), dtype=np.int64)
        for i, (end, n) in enumerate(zip(ends, windows.counts)):
            mask = gone[end - n:end]
            removed[i] = mask.sum()
            if removed[i]:
                kept[i] = b" ".join([w for w, g in zip(spaced[i].split(b" "), mask.tolist()) if not g]).decode()
        return pa.table({"others": table["others"], "text": pa.array(kept, table["text"].type),
                         "n_words": pa.array(windows.counts), "n_removed": pa.array(removed)})

    asked = texts_only.groupBy("pack").applyInArrow(first_level, ASKED)
    for before, length in zip(lengths, lengths[1:]):
        answers = asked.groupBy("bucket").applyInArrow(_answer, ANSWERED)
        asked = texts_only.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
            next_level(before, length), ASKED)
    answers = asked.groupBy("bucket").applyInArrow(_answer, ANSWERED)
    others_type = packed.schema["others"].dataType.simpleString()
    result = texts_only.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        cut, f"others {others_type}, text string, n_words long, n_removed long")
    columns = [F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c)
               for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(*columns, "n_words", "n_removed")


def substring_dedup(spark, root: str) -> DataFrame:
    """Words that each document keeps once passages of 35 words found elsewhere are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, keep_spacing=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
