"""Text quality learned from heuristics instead of labels.

Several simple labellers vote on each document or abstain.  How accurate each
one is follows from how often they agree: expectation-maximisation alternates
between the likely label of each combination of votes and the accuracy of each
labeller.  The resulting probabilities train a linear scorer on hashed byte
triples, which also judges texts on which every labeller abstains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.logistic import sigmoid
from songsift.llm.words import distinct, texts

LETTERS = np.array([chr(i).isalpha() or i >= 128 for i in range(256)])
CAPITALS = np.array([65 <= i <= 90 for i in range(256)])
MARKS = np.array([33 <= i < 127 and not chr(i).isalnum() and chr(i) not in ".,;:'\"()?-" for i in range(256)])
HASH_BITS = 18

LABELLERS = ("length", "odd marks", "capitals", "word length", "repeated lines", "common words")


def votes(text: bytes | None) -> list[int]:
    """One vote per labeller: 1 good, -1 poor, 0 no opinion."""
    words = (text or b"").split()
    if not words:
        return [-1, 0, 0, 0, 0, 0]
    seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    letters, marks = max(1, seen[LETTERS].sum()), seen[MARKS].sum()
    lines = [line for line in text.splitlines() if line.strip()]
    mean_word = sum(map(len, words)) / len(words)
    fresh = len(set(lines)) / max(1, len(lines))
    kinds = len(set(words)) / len(words)
    low_high = lambda value, poor, good: -1 if poor else 1 if good else 0
    return [
        low_high(0, len(words) < 8, len(words) >= 60),
        low_high(0, marks > 0.04 * letters, marks < 0.01 * letters),
        low_high(0, seen[CAPITALS].sum() > 0.3 * letters, seen[CAPITALS].sum() < 0.1 * letters),
        low_high(0, not 2.5 <= mean_word <= 9, 3.5 <= mean_word <= 7.5),
        low_high(0, fresh < 0.7, fresh > 0.95 and len(lines) > 1),
        low_high(0, kinds > 0.95 and len(words) > 60, kinds < 0.85),
    ]


def label_model(patterns: dict[tuple[int, ...], int], steps: int = 200) -> dict[tuple[int, ...], float]:
    """Probability of a good text for each combination of votes, by expectation-maximisation.

    Labellers are taken as independent given the label.  They start as better
    than chance, which fixes which of the two classes is the good one.
    """
    if not patterns:
        return {}
    cast = np.array(list(patterns))
    weight = np.array(list(patterns.values()), dtype=float)
    kinds = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = sigmoid(1.5 * cast.sum(axis=1) + 0.5)
    for _ in range(steps):
        prior = ((weight * good).sum() + 1) / (weight.sum() + 2)
        logs = []
        for p, share in ((good, prior), (1 - good, 1 - prior)):
            given = np.einsum("p,plk->lk", weight * p, kinds) + 1.0
            logs.append(np.log(share) + np.einsum("plk,lk->p", kinds, np.log(given / given.sum(axis=1, keepdims=True))))
        good = sigmoid(logs[0] - logs[1])
    return dict(zip(patterns, good.tolist()))


def hashed_triples(text: bytes | None) -> np.ndarray:
    """A bucket for each three neighbouring bytes of the text."""
    data = np.frombuffer(text or b"", dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.uint32)
    packed = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return packed * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)


def _train_linear(rows: list[tuple[np.ndarray, np.ndarray, float]], steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights over hashed features, the intercept last, by adaptive gradient steps towards soft labels."""
    weights, squares = np.zeros((1 << HASH_BITS) + 1), np.full((1 << HASH_BITS) + 1, 1e-8)
    if not rows:
        return weights
    features = np.concatenate([f for f, _, _ in rows])
    values = np.concatenate([v for _, v, _ in rows])
    row = np.repeat(np.arange(len(rows)), [len(f) for f, _, _ in rows])
    wanted = np.array([p for _, _, p in rows])
    for _ in range(steps):
        error = sigmoid(np.bincount(row, values * weights[features], len(rows)) + weights[-1]) - wanted
        slope = np.append(np.bincount(features, values * error[row], 1 << HASH_BITS), error.sum()) / len(rows)
        slope[:-1] += 1e-6 * weights[:-1]
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
    return weights


def score_quality(docs: DataFrame, text_col: str = "text", key_col: str = "doc_id", sample: int = 4000) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``weak_label`` (probability from the votes alone) and ``votes`` to ``docs``.

    Accuracies of the labellers are estimated over all documents.  The linear
    scorer is trained on about ``sample`` random documents, chosen by a hash of
    ``key_col``; it then scores every whole text.  Null and empty texts have the
    vote of the length labeller alone and score by the intercept.  Columns of
    ``docs`` with the new names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("quality_score", "weak_label", "votes")]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))

    def vote(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in texts(batch["text"])], pa.list_(pa.int32()))],
                                             ["votes"])

    cast = rows.select("text").mapInArrow(vote, "votes array<int>").groupBy("votes").count().collect()
    total = sum(r["count"] for r in cast)
    labels = label_model({tuple(r["votes"]): r["count"] for r in cast})

    def features(batches):
        for batch in batches:
            out = []
            for text in texts(batch["text"]):
                found, seen = distinct(hashed_triples(text))
                out.append((found.tolist(), (np.sqrt(seen) / np.sqrt(max(1, seen.sum()))).tolist(), labels[tuple(votes(text))]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.list_(pa.int64())), pa.array([o[1] for o in out], pa.list_(pa.float64())),
                 pa.array([o[2] for o in out], pa.float64())], ["features", "values", "label"])

    share = min(1.0, sample / max(1, total))
    chosen = (docs.where(F.pmod(F.xxhash64(key_col, F.lit("quality")), F.lit(1 << 30)) < share * (1 << 30))
              .select(F.col(text_col).cast("string").alias("text"))
              .mapInArrow(features, "features array<long>, values array<double>, label double"))
    weights = _train_linear([(np.array(r[0], dtype=np.int64), np.array(r[1]), r[2]) for r in chosen.toLocalIterator()])
    shared = docs.sparkSession.sparkContext.broadcast((weights, labels))

    def score(batches):
        weights, labels = shared.value
        for batch in batches:
            scores, cast = np.zeros(batch.num_rows), []
            for i, text in enumerate(texts(batch["text"])):
                found, seen = distinct(hashed_triples(text))
                scores[i] = np.sqrt(seen) @ weights[found] / np.sqrt(max(1, seen.sum())) + weights[-1]
                cast.append(votes(text))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sigmoid(scores)), pa.array([labels[tuple(v)] for v in cast], pa.float64()),
                 pa.array(cast, pa.list_(pa.int32()))], ["row", "quality_score", "weak_label", "votes"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(score, f"row {kind}, quality_score double, weak_label double, votes array<int>").select(
        *[F.col("row")[c].alias(c) for c in keep], "quality_score", "weak_label", "votes")


def quality_scores(spark, root: str) -> DataFrame:
    """Quality of every document, learned from heuristic votes."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")
