"""Words of a text as numpy arrays.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, in UTF-8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20


def texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; null stays None."""
    return column.cast(pa.large_binary()).to_pylist()


def single_spaced(text: bytes | None) -> bytes:
    """The words of a text, joined by one space."""
    return b" ".join(text.split()) if text else b""


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of a result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs hash alike wherever they lie.

    Sums of value x base^position are taken from one running total, and a
    multiplication by base^-start makes them independent of the position.
    """
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=total[1:])
    inverse = _powers(pow(BASE, -1, 1 << 64), len(values) + 1)
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_hashes(spaced: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a single-spaced text."""
    if not spaced:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(spaced, dtype=np.uint8)
    gaps = np.flatnonzero(data == 32)
    return run_hashes(BYTE_VALUES[data], np.append(0, gaps + 1), np.append(gaps, len(data)))


def corpus_word_hashes(spaced: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts in one array, and the number of words of each text.

    Texts are hashed in blocks of about a megabyte, which bounds the memory
    for per-byte values.
    """
    counts = np.array([t.count(b" ") + 1 if t else 0 for t in spaced], dtype=np.int64)
    hashes, block, size = [], [], 0
    for t in spaced:
        if t:
            block.append(t)
            size += len(t)
        if size >= BLOCK_BYTES:
            hashes.append(word_hashes(b" ".join(block)))
            block, size = [], 0
    hashes.append(word_hashes(b" ".join(block)))
    return np.concatenate(hashes), counts


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order and how often each occurs; much faster than ``np.unique`` here."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[first], np.diff(np.append(first, len(ordered)))
