"""Importance resampling, Merkle manifests and removal of earlier strings, against plain readings of small invented rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from songsift.llm import suffixes
from songsift.llm.manifest import folded_root, leaf_digest, merkle_manifest, siblings_digest
from songsift.llm.resampling import draw_highest, importance_scores, span_crcs
from songsift.llm.suffixes import remove_earlier_strings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _rows() -> list[tuple]:
    """Made-up documents: random words, copies, shared passages, periodic text, control characters, missing values."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice("Alpha beta gamma ünder delta 中文 epsilon".split()) + str(rng.randrange(40)) for _ in range(n))
    passage = say(40)
    texts = [say(60), say(200), passage, f"{say(9)} {passage} {say(12)}", f"{passage}{passage}", "a" * 400, "ab" * 300, "\0" * 250,
             "", None, " ", "é" * 120, say(3), say(700)]
    texts += [texts[1], texts[1][:700], texts[1][5:], say(5) + texts[1][300:900], "b" + "a" * 150] + [say(25) for _ in range(40)]
    return [(i if i != 4 else None, t, [None, "en", "de", "é"][i % 4], f"s{i}", -i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, lang string, score string, place long")


def test_crc_of_spans_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 70000, dtype=np.uint8)
    sizes = np.concatenate([np.arange(1, 200), [256, 1000, 4096, 69000]])
    starts = rng.integers(0, 70001 - sizes)
    assert span_crcs(data, starts, starts + sizes).tolist() == [
        zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, sizes)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_highest_scores(spark, docs, longest):
    target = spark.createDataFrame([("alpha1 beta2 Gamma3",), (None,), ("",), ("中文7 中文7",)], "text string")
    buckets = 500

    def features(text):
        words = WORD.findall(_lower(text or ""))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = _rows()
    s = Counter(b for r in rows for b in features(r[1]))
    t = Counter(b for r in target.collect() for b in features(r.text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    scored = importance_scores(docs, target, longest, buckets)
    got = {r.doc_id: r for r in draw_highest(scored, percent=30).collect()}
    scores = {}
    for i, text, *_ in rows:
        name = f"2024:{i}" if i is not None else f"2024:-{text}"
        noise = math.floor(-1000 * math.log(-math.log((int(sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32)))
        weight = sum(gain[b] for b in features(text))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(features(text)), weight, weight + noise)
        assert got[i].n_words == len(WORD.findall(_lower(text or "")))
        scores[i] = weight + noise
    long = sorted((i for i in scores if got[i].n_words >= 20), key=lambda i: (-scores[i], i is None, i))
    drawn = long[:30 * len(long) // 100]
    assert {i: r["rank"] for i, r in got.items()} == {i: drawn.index(i) + 1 if i in drawn else None for i in scores}
    assert got[5].place == -5 and drawn


def test_resampling_of_empty_tables(docs):
    none = docs.where("false")
    assert draw_highest(importance_scores(none, none)).count() == 0
    assert importance_scores(docs, none).count() == len(_rows())


def _levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i:i + arity]).encode()).hexdigest() for i in range(0, len(nodes), arity)]
        levels.append(nodes)
    return levels


@pytest.mark.parametrize("arity,levels", [(8, 4), (3, 1), (2, 2)])
def test_manifest_proves_every_row(docs, arity, levels):
    text_of = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, text, lang, *_ in _rows():
        groups[lang].append((i is not None, i, sha256((text_of(i) + text_of(text)).encode()).hexdigest()))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([leaf for *_, leaf in sorted(groups[g], key=lambda r: (r[0], r[1] or 0))], arity) for g in names}
    top = _levels([trees[g][-1][0] for g in names], arity)
    got = {r.leaf: r for r in merkle_manifest(docs, leaf_digest("doc_id", "text"), arity=arity, levels=levels).select(
        "*", folded_root("leaf").alias("folded"), folded_root(F.lit("other")).alias("other"), siblings_digest().alias("siblings")).collect()}
    for n, g in enumerate(names):
        for i, leaf in enumerate(trees[g][0]):
            siblings = []
            for tree, at in ((trees[g], i), (top, n)):
                for nodes in tree[:-1]:
                    first = at // arity * arity
                    siblings += nodes[first:at] + nodes[at + 1:first + arity]
                    at //= arity
            row = got[leaf]
            assert (row.subroot, row.root, row.folded) == (trees[g][-1][0], top[-1][0], top[-1][0])
            assert row.siblings == sha256("".join(siblings).encode()).hexdigest() and row.other != row.root
            assert row.place is not None and row.lang == g


def test_manifest_of_few_rows(docs):
    assert merkle_manifest(docs.where("false"), leaf_digest("doc_id")).count() == 0
    one = merkle_manifest(docs.where("doc_id = 1"), leaf_digest("doc_id")).first()
    assert one.leaf == one.subroot == one.root == sha256(b"1:1").hexdigest() and one.proof == []
    twice = docs.where("doc_id = 1")
    assert merkle_manifest(twice.union(twice), leaf_digest("doc_id")).count() == 2


def _expected(rows: list[tuple], window: int) -> dict:
    seen, found = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - window + 1):
            string = data[at:at + window]
            if string in seen:
                gone[at:at + window] = b"\1" * window
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), None if text is None else kept)
    return found


@pytest.mark.parametrize("window", [8, 30, 100, 150])
def test_earlier_strings_go(docs, window):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.text and bytes(r.text) if r.text is not None else None)
           for r in remove_earlier_strings(docs, window=window).collect()}
    assert got == _expected(_rows(), window)


def test_earlier_strings_across_pieces_of_long_texts(spark):
    """Texts longer than a piece, so that copies are compared across its edges."""
    rng = random.Random(6)
    piece = suffixes.PIECE_BYTES
    long = "".join(rng.choices("abcdefgh", k=2 * piece + 5000))
    rows = [(1, long), (2, "x" + long[piece - 300:piece + 300] + "y"), (3, long), (4, "y" * 70 + long[2 * piece - 50:])]
    got = {r.doc_id: (r.n_removed, r.n_spans, r.kept) for r in remove_earlier_strings(
        spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("*", "string(text) AS kept").collect()}
    assert got == {1: (0, 0, long), 2: (600, 1, "xy"), 3: (len(long), 1, ""), 4: (5050, 1, "y" * 70)}


def test_earlier_strings_of_repeated_rows(docs):
    assert remove_earlier_strings(docs.where("false")).count() == 0
    both = remove_earlier_strings(docs.union(docs)).agg(F.sum("n_bytes"), F.sum("n_removed")).first()
    once = remove_earlier_strings(docs).agg(F.sum("n_bytes"), F.sum("n_removed")).first()
    short = sum(len((t or "").encode()) for _, t, *_ in _rows() if len((t or "").encode()) < 100)
    assert both[0] - both[1] == once[0] - once[1] + short
