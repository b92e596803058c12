"""Removal of byte strings that already occurred earlier in a corpus, by prefix-free parsing.

A rolling hash marks triggers: short strings whose hash is the smallest around them.
Every ``window``-byte string holds one, and equal strings hold it at the same place.
So texts fall into phrases, each with the strings that share its trigger, and copied
text gives the same phrases wherever it lies.

A phrase that occurs several times is decided at once: all its strings stay only at its
first occurrence.  What is left are different phrases with one trigger, as at the edges
of copied passages.  Of these, a suffix array of the dictionary (the phrases up to the end of their
trigger) and one of the parse (what follows) are combined into the order of the corpus,
where equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.words import BASE, BYTE_VALUES, mixed, texts

MOST_STARTS = 64  # strings per phrase, one bit each in an answer
PACK_BYTES = 8 << 20
PIECE_BYTES = 1 << 18  # hashed at once; small enough for a processor's cache
SORTED_AT_ONCE = 1 << 16  # suffixes of the dictionary, about 100 bytes each
NO_ID = np.iinfo(np.int64).max


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _RollingHash:
    """Hashes of any run of a block of bytes, from one running total."""

    def __init__(self, data: np.ndarray, most: int):
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, most)[:len(data)], out=self.total[1:])
        self.back = _powers(pow(BASE, -1, 1 << 64), most)

    def every(self, length: int) -> np.ndarray:
        """One value per position, only good for comparing."""
        sums = self.total[length:] - self.total[:-length]
        return sums * self.back[:len(sums)] * np.uint64(BASE)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])


def _slices(ends: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Parts of a pack, each hashed at once: several texts, or a piece of a long one that overlaps the next.

    Long texts are cut at fixed distances from their own start, so that copies are cut alike.
    """
    first = begin = 0
    for end in ends.tolist():
        if end - begin > PIECE_BYTES:
            if begin > first:
                yield first, begin
            for at in range(begin, end - window + 1, PIECE_BYTES):
                yield at, min(at + PIECE_BYTES + window - 1, end)
            first = end + 1
        elif end - first > PIECE_BYTES:
            yield first, begin
            first = begin
        begin = end + 1
    if begin > first:
        yield first, begin - 1


class _Pack:
    """The texts of one group in order, joined by a byte that belongs to none, and their phrases.

    ``first`` is where a phrase's first string starts, ``count`` how many strings it has, ``offset`` where
    its trigger lies, and ``trigger`` and ``phrase`` are hashes.
    """

    def __init__(self, table: pa.Table, window: int, trigger_size: int):
        given = texts(table["text"])
        ids = [NO_ID if i is None else i for i in table["id"].to_pylist()]
        ties = table["tie"].to_pylist()
        self.rows = sorted(range(len(given)), key=lambda i: (ids[i], ties[i], given[i] or b""))
        self.joined = b"\0".join([given[i] or b"" for i in self.rows])
        self.data = np.frombuffer(self.joined, dtype=np.uint8)
        sizes = np.array([len(given[i] or b"") for i in self.rows], dtype=np.int64)
        del given
        self.ends = np.cumsum(sizes + 1) - 1
        self.begins = self.ends - sizes
        self.ids = np.array([ids[i] for i in self.rows], dtype=np.int64)
        self.ties = np.array([ties[i] for i in self.rows], dtype=np.uint64) << np.uint64(32)
        self.window, self.trigger_size = window, trigger_size
        parts = [self._phrases(a, b) for a, b in _slices(self.ends, window) if b - a >= window]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [
            np.empty(0, dtype=kind) for kind in (np.int64, np.uint8, np.uint8, np.uint64, np.uint64)]
        del parts
        self.first, self.count, self.offset, self.trigger, self.phrase = columns
        _, once = np.unique(self.phrase, return_index=True)
        self.new = np.zeros(len(self.phrase), dtype=bool)  # its first occurrence in this pack
        self.new[once] = True

    def _phrases(self, a: int, b: int) -> tuple[np.ndarray, ...]:
        hashes = _RollingHash(self.data[a:b], 2 * PIECE_BYTES)
        values = hashes.every(self.trigger_size)
        low = np.uint64((2 * PIECE_BYTES) - 1)
        values = (values & ~low) | np.arange(len(values), dtype=np.uint64)
        width, done = self.window - self.trigger_size + 1, 1
        while done < width:
            step = min(done, width - done)
            values, done = np.minimum(values[:-step], values[step:]), done + step
        trigger = (values & low).astype(np.int64)
        new = np.append(True, trigger[1:] != trigger[:-1])
        # phrases end with their text
        ends = self.ends[slice(*np.searchsorted(self.ends, (a, b)))] - a
        edges = np.concatenate([ends - self.window, ends]) + 1
        new[edges[(edges > 0) & (edges < len(new))]] = True
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(new)))
        last = first + count - 1 + self.window
        inside = last <= self.ends[np.searchsorted(self.ends, first + a)] - a
        first, count, last, trigger = first[inside], count[inside], last[inside], trigger[first[inside]]
        return (first + a, count.astype(np.uint8), (trigger - first).astype(np.uint8), hashes.runs(trigger, trigger + self.trigger_size), hashes.runs(first, last))

    def order_keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id, and tie and start in one number, by which occurrences are compared."""
        text = np.searchsorted(self.ends, self.first[chosen])
        return self.ids[text], self.ties[text] + (self.first[chosen] - self.begins[text]).astype(np.uint64)


def _lists(pack: int, trigger: np.ndarray, buckets: int, columns: dict[str, np.ndarray | list[bytes]]) -> pa.Table:
    """One row per bucket of triggers, each column packed into one binary value."""
    bucket = (trigger >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    cut = lambda c, p: b"".join([c[i] for i in p.tolist()]) if isinstance(c, list) else c[p].tobytes()
    return pa.table({"bucket": pa.array(used.astype(np.int64)), "pack": pa.array([pack] * len(used), pa.int64())}
                    | {name: pa.array([cut(c, p) for p in parts], pa.binary()) for name, c in columns.items()})


def _joined(table: pa.Table, **kinds: type) -> tuple[np.ndarray, ...]:
    """The packed columns of all rows as arrays, and before them the row of each value."""
    columns = [np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in kinds.items()]
    name, kind = next(iter(kinds.items()))
    sizes = [len(v) // np.dtype(kind).itemsize for v in table[name].to_pylist()]
    return np.repeat(np.arange(len(sizes)), sizes), *columns


COMPARED = "bucket long, pack long, trigger binary, phrase binary, id binary, at binary"
SPELLED = COMPARED + ", count binary, offset binary, bytes binary"
ANSWER = "pack long, later binary, unclear binary, phrase binary, repeated binary"


def _answers(packs: pa.ChunkedArray, row: np.ndarray, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """For each row and name, the values where the mask holds."""
    ends = np.cumsum(np.bincount(row, minlength=len(packs)))
    parts = [slice(a, b) for a, b in zip(np.append(0, ends), ends)]
    given = {name: pa.array([values[p][mask[p]].tobytes() for p in parts], pa.binary()) for name, (values, mask) in columns.items()}
    empty = pa.array([b""] * len(packs), pa.binary())
    return pa.table({"pack": packs.cast(pa.int64())} | {n: given.get(n, empty) for n in ("later", "unclear", "phrase", "repeated")})


def _compare_phrases(table: pa.Table) -> pa.Table:
    """Tell packs which phrases occurred before, and which first ones share their trigger with others."""
    table = table.sort_by("pack")
    row, trigger, phrase, id_, at = _joined(table, trigger=np.uint64, phrase=np.uint64, id=np.int64, at=np.uint64)
    order = np.lexsort((row, at, id_, phrase, trigger))
    trigger, ordered = trigger[order], phrase[order]
    new_trigger = np.append(True, trigger[1:] != trigger[:-1])[:len(order)]
    new_phrase = new_trigger | np.append(True, ordered[1:] != ordered[:-1])[:len(order)]
    group = np.cumsum(new_trigger) - 1
    shared = np.bincount(group, new_phrase)[group] > 1 if len(group) else new_phrase
    later, unclear = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=bool)
    later[order], unclear[order] = ~new_phrase, new_phrase & shared
    return _answers(table["pack"], row, later=(phrase, later), unclear=(phrase, unclear))


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings, padded to whole words of 8 bytes, and for each in that order whether it differs from the one before."""
    keys = np.ascontiguousarray(rows).view(">u8")
    order = np.lexsort(keys.T[::-1])
    ordered = keys[order]
    return order, np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[:len(order)]


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Place of each byte string among the different ones."""
    order, new = _sorted(rows)
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks


def _padded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    found = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    found[np.arange(width) >= sizes[:, None]] = 0
    return found


def repeated_strings(data: np.ndarray, begins: np.ndarray, count: np.ndarray, offset: np.ndarray, keys: tuple[np.ndarray, ...],
                     window: int, trigger_size: int) -> np.ndarray:
    """For each phrase, a bit for every string that an earlier phrase holds too.

    The suffixes of the dictionary are sorted first, then the parse after them.  Both orders together are that of
    the corpus: strings are equal if their dictionary suffixes are and what follows agrees up to ``window`` bytes.
    ``data`` must go on for another ``window + 8`` bytes after the last phrase.
    """
    rest = -(-(window - trigger_size) // 8) * 8 or 8
    whole = -(-window // 8) * 8
    # the dictionary: different phrases up to the end of their trigger, and all their suffixes that hold it
    heads = _padded(data, begins, offset + trigger_size, whole)
    order, new = _sorted(np.column_stack([heads, (offset[:, None] >> np.arange(56, -8, -8)).astype(np.uint8)]))
    head = np.empty(len(order), dtype=np.int64)
    head[order] = np.cumsum(new) - 1
    sample = order[new]
    suffixes = offset[sample] + 1
    before = np.cumsum(suffixes) - suffixes
    at = np.arange(suffixes.sum()) - np.repeat(before, suffixes)
    suffix_rank = _ranks(_padded(data, np.repeat(begins[sample], suffixes) + at,
                                 np.repeat(offset[sample] + trigger_size, suffixes) - at, whole))
    # the parse: what follows the trigger, and from which length on neighbours in its order differ
    follows = _padded(data, begins + offset + trigger_size, count - 1 + window - offset - trigger_size, rest)
    order, _ = _sorted(follows)
    ordered = follows[order]
    common = np.append(-1, np.cumprod(ordered[1:] == ordered[:-1], axis=1, dtype=np.int8).sum(axis=1))[:len(order)]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    # the corpus: all strings of all phrases
    entry = np.repeat(np.arange(len(count)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    suffix = suffix_rank[before[head[entry]] + start]
    needed = window - trigger_size - offset[entry] + start
    follow = np.empty(len(entry), dtype=np.int64)
    for length in np.unique(needed).tolist():
        alike = np.cumsum(common < length)
        chosen = needed == length
        follow[chosen] = alike[place[entry[chosen]]]
    id_, at_ = keys
    order = np.lexsort((at_[entry] + start.astype(np.uint64), id_[entry], follow, needed, suffix))
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for column in (suffix, needed, follow):
        same &= column[order][1:] == column[order][:-1]
    again = order[1:][same]
    found = np.zeros(len(count), dtype=np.uint64)
    np.bitwise_or.at(found, entry[again], np.uint64(1) << start[again].astype(np.uint64))
    return found


def _pack_of(table: pa.Table) -> int:
    return table["pack"][0].as_py()


def _found(answers: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(answers[name].to_pylist()), dtype=np.uint64)


def remove_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller integer id, or further left in the same one.  Documents without an id come last; among
    equal ids the order is arbitrary but the same throughout.  Strings never cross documents and are judged on the texts as given.

    Returns the columns of ``docs``, with what remains of the text as ``binary`` (a cut may fall inside a
    character), followed by ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs.  Null texts stay null
    with 0 bytes.  Columns of ``docs`` named like the new ones are replaced.

    Texts are dealt once to packs of about 8 MB.  A pack asks about each different phrase once, so a passage that many
    documents share costs one hash per pack.
    """
    if window < 8:
        raise ValueError("window must be at least 8")
    trigger_size = max(window - MOST_STARTS + 1, window // 3)
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    packs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PACK_BYTES))
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_removed", "n_spans")]
    text = F.col(text_col).cast("string")
    packed = docs.select(F.pmod(F.xxhash64(id_col, text, F.monotonically_increasing_id()), F.lit(packs)).alias("pack"),
                         text.alias("text"), F.col(id_col).cast("long").alias("id"),
                         F.pmod(F.xxhash64(text), F.lit(1 << 32)).alias("tie"), F.struct(*others).alias("others"))

    def ask(table: pa.Table) -> pa.Table:
        pack = _Pack(table, window, trigger_size)
        chosen = np.flatnonzero(pack.new)
        id_, at = pack.order_keys(chosen)
        return _lists(_pack_of(table), pack.trigger[chosen], packs,
                      {"trigger": pack.trigger[chosen], "phrase": pack.phrase[chosen], "id": id_, "at": at})

    def spell(table: pa.Table, answers: pa.Table) -> pa.Table:
        unclear = _found(answers, "unclear")
        if not table.num_rows or not len(unclear):
            return _lists(0, np.empty(0, dtype=np.uint64), 1, dict.fromkeys(
                ("trigger", "phrase", "id", "at", "count", "offset", "bytes"), np.empty(0, dtype=np.uint64)))
        pack = _Pack(table, window, trigger_size)
        chosen = np.flatnonzero(pack.new & np.isin(pack.phrase, unclear))
        id_, at = pack.order_keys(chosen)
        first, count = pack.first[chosen], pack.count[chosen]
        spelled = [pack.data[a:b].tobytes() for a, b in zip(first.tolist(), (first + count - 1 + window).tolist())]
        return _lists(_pack_of(table), pack.trigger[chosen], packs,
                      {"trigger": pack.trigger[chosen], "phrase": pack.phrase[chosen], "id": id_, "at": at,
                       "count": count, "offset": pack.offset[chosen], "bytes": spelled})

    def order_corpus(table: pa.Table) -> pa.Table:
        table = table.sort_by("pack")
        row, trigger, phrase, id_, at, count, offset = _joined(
            table, trigger=np.uint64, phrase=np.uint64, id=np.int64, at=np.uint64, count=np.uint8, offset=np.uint8)
        data = np.frombuffer(b"".join([*table["bytes"].to_pylist(), bytes(window + 8)]), dtype=np.uint8)
        count, offset = count.astype(np.int64), offset.astype(np.int64)
        sizes = count - 1 + window
        begins = np.cumsum(sizes) - sizes
        order = np.argsort(trigger, kind="stable")
        # strings with different triggers differ, so groups of triggers are sorted one after another
        total = np.cumsum(count[order])
        new = np.flatnonzero(np.append(True, trigger[order][1:] != trigger[order][:-1]))
        part = (total[new] - count[order][new]) // SORTED_AT_ONCE
        cuts = np.append(new[np.append(True, part[1:] != part[:-1])], len(order))
        repeated = np.zeros(len(order), dtype=np.uint64)
        for a, b in zip(cuts, cuts[1:]):
            p = order[a:b]
            repeated[p] = repeated_strings(data, begins[p], count[p], offset[p], (id_[p], at[p]), window, trigger_size)
        some = repeated > 0
        return _answers(table["pack"], row, phrase=(phrase, some), repeated=(repeated, some))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _Pack(table, window, trigger_size)
        whole = ~pack.new | np.isin(pack.phrase, _found(answers, "later"))
        phrase, repeated = _found(answers, "phrase"), _found(answers, "repeated")
        known = np.argsort(phrase)
        some = np.flatnonzero(~whole & np.isin(pack.phrase, phrase))
        masks = repeated[known][np.searchsorted(phrase[known], pack.phrase[some])] if len(some) else repeated[:0]
        which, bit = np.nonzero(masks[:, None] >> np.arange(MOST_STARTS, dtype=np.uint64) & np.uint64(1))
        starts = np.concatenate([pack.first[whole], pack.first[some][which] + bit])
        ends = np.concatenate([pack.first[whole] + pack.count[whole] - 1, pack.first[some][which] + bit]) + window
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        new = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
        starts, ends = starts[new], ends[np.append(new[1:], True)[:len(ends)]]
        text_of = np.searchsorted(pack.ends, starts)
        spans = np.bincount(text_of, minlength=len(pack.rows))
        removed = np.bincount(text_of, ends - starts, minlength=len(pack.rows)).astype(np.int64)
        last = np.cumsum(spans)
        kept = []
        for begin, end, a, b in zip(pack.begins.tolist(), pack.ends.tolist(), (last - spans).tolist(), last.tolist()):
            edges = zip([begin, *ends[a:b].tolist()], [*starts[a:b].tolist(), end])
            kept.append(b"".join([pack.joined[i:j] for i, j in edges]))
        rows = table.take(pa.array(pack.rows, pa.int64()))
        missing = rows["text"].is_null().to_pylist()
        return pa.table({"others": rows["others"], "text": pa.array([None if m else k for m, k in zip(missing, kept)], pa.binary()),
                         "n_bytes": pa.array(pack.ends - pack.begins), "n_removed": pa.array(removed), "n_spans": pa.array(spans)})

    by_pack = packed.groupBy("pack")
    compared = by_pack.applyInArrow(ask, COMPARED).groupBy("bucket").applyInArrow(_compare_phrases, ANSWER)
    spelled = by_pack.cogroup(compared.groupBy("pack")).applyInArrow(spell, SPELLED)
    answers = compared.unionByName(spelled.groupBy("bucket").applyInArrow(order_corpus, ANSWER))
    kind = packed.schema["others"].dataType.simpleString()
    result = by_pack.cogroup(answers.groupBy("pack")).applyInArrow(
        cut, f"others {kind}, text binary, n_bytes long, n_removed long, n_spans long")
    columns = [F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c)
               for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans")]
    return result.select(*columns, "n_bytes", "n_removed", "n_spans")


def earlier_string_dedup(spark, root: str) -> DataFrame:
    """What each document keeps once all strings of 100 bytes that occurred before are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_earlier_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"))
