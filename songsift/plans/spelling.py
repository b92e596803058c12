"""Spelling corrections: pairs of texts within two edits, found by shared keys instead of comparing all pairs.

Short texts share what is left after deleting up to two characters from each.  The number of
such keys grows with the square of the length, so longer texts are cut into four pieces
instead: two edits leave at least two pieces as they were, at most two characters away.
"""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SHORT = 20  # characters up to which deletions are used
PIECES = 4


def _without(text: Column, *places: Column) -> Column:
    """``text`` without the characters at ``places`` (ascending, from 1)."""
    start, kept = F.lit(1), []
    for place in places:
        kept.append(F.substring(text, start, place - start))
        start = place + 1
    return F.concat(*kept, F.substring(text, start, F.char_length(text)))


def deletion_keys(text: Column) -> Column:
    """All texts left after deleting up to two characters."""
    size = F.char_length(text)
    one = F.transform(F.sequence(F.lit(1), size), lambda i: _without(text, i))
    two = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.transform(
        F.sequence(i + 1, size), lambda j: _without(text, i, j))))
    return F.array_distinct(F.concat(F.array(text), one, F.when(size > 1, two).otherwise(F.array())))


def _piece_key(text: Column, size: Column, pieces: tuple[Column, Column], shifts: tuple[Column, Column]) -> Column:
    """Hash of two pieces of a text of ``size`` characters, read from ``text`` with each piece shifted."""
    parts = []
    for piece, shift in zip(pieces, shifts):
        start, end = F.floor(size * piece / PIECES), F.floor(size * (piece + 1) / PIECES)
        parts.append(F.substring(text, (start + 1 + shift).cast("int"), (end - start).cast("int")))
    return F.xxhash64(size, pieces[0] * PIECES + pieces[1], *parts)


def _keys(text: Column, moves: list[tuple[int, int, int]]) -> Column:
    """Keys of every two of the four pieces under each of the ``moves``: characters added before, between and after them."""
    cases = [dict(zip("pqabc", (*pieces, *move))) for pieces in combinations(range(PIECES), 2) for move in moves]
    # read from one constant, which keeps the plan small
    table = F.from_json(F.lit(json.dumps(cases)), "array<struct<p: int, q: int, a: int, b: int, c: int>>")
    return F.array_distinct(F.transform(table, lambda m: _piece_key(
        text, F.char_length(text) - m["a"] - m["b"] - m["c"], (m["p"], m["q"]), (m["a"], m["a"] + m["b"]))))


def piece_keys(text: Column) -> Column:
    """One key for every two of the four pieces."""
    return _keys(text, [(0, 0, 0)])


def shifted_piece_keys(text: Column) -> Column:
    """The keys that any text within two edits can have."""
    return _keys(text, [m for m in product(range(-EDITS, EDITS + 1), repeat=3) if sum(map(abs, m)) <= EDITS])


def spelling_corrections(texts: DataFrame, factor: float = 2) -> DataFrame:
    """The likeliest correction of each text in ``texts`` (``text``, ``rows``).

    A text may be corrected to one with at least ``factor`` times its rows if that takes at most two
    edits and fewer than half as many as the text has characters.  The fewest edits win, then
    the most rows, then the smaller text.  Texts of any length are compared whole.
    """
    size = F.char_length("text")
    text = F.col("text")
    common = texts.where(F.col("rows") >= factor).select(F.col("text").alias("correction"), F.col("rows").alias("correction_rows"))
    other = F.col("correction")
    short = (texts.where((size > 2) & (size <= SHORT + EDITS)).withColumn("key", F.explode(deletion_keys(text)))
             .join(common.where(F.char_length(other) <= SHORT + EDITS).withColumn("key", F.explode(deletion_keys(other))), "key"))
    long = (texts.where(size > SHORT).withColumn("key", F.explode(shifted_piece_keys(text)))
            .join(common.where(F.char_length(other) > SHORT).withColumn("key", F.explode(piece_keys(other))), "key"))
    found = (short.drop("key").unionByName(long.drop("key"))
             .where((other != text) & (F.col("correction_rows") >= F.col("rows") * factor))
             .withColumn("edits", F.levenshtein(text, other, EDITS))
             .where((F.col("edits") >= 0) & (2 * F.col("edits") < size)))
    best = F.min(F.struct("edits", (-F.col("correction_rows")).alias("fewer"), "correction")).alias("best")
    return found.groupBy("text", "rows").agg(best).select(
        "text", "best.correction", "best.edits", "rows", (-F.col("best.fewer")).alias("correction_rows"))
