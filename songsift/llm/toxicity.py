"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Both hold the words common to the language of the corpus; the toxic one also
holds what toxic documents say clearly more often than others.  A window of text that becomes
shorter with the toxic dictionary shares strings with toxic text.  A document counts
by its strongest stretch of windows, so a toxic passage isn't lost in a long clean text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songsift.llm.logistic import fit_logistic, sigmoid
from songsift.llm.storage import stored
from songsift.llm.words import texts

PARAMETERS = dict(window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=5,
                  strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)


class CompressionDistance:
    """The two dictionaries and the calibration of their difference."""

    def __init__(self, ordinary: bytes, toxic: bytes, window: int, stretch: int = 16):
        self.ordinary, self.toxic, self.window, self.stretch = ordinary, toxic, window, stretch
        self.threshold, self.slope = np.inf, 1.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary))
        return made

    def saving(self, text: bytes | None, compressors: list[zstandard.ZstdCompressor]) -> float:
        """Square root of the bytes that a window saves with the toxic dictionary, on average over the strongest stretch."""
        words = (text or b"").lower().split()
        ordinary, toxic = (c.compress for c in compressors)
        windows = [b" ".join(words[i:i + self.window]) for i in range(0, len(words), self.window)]
        total = np.cumsum([0] + [max(0, len(ordinary(w)) - len(toxic(w))) for w in windows])
        size = min(self.stretch, len(windows))
        return math.sqrt((total[size:] - total[:len(total) - size]).max() / max(1, size))

    def calibrate(self, savings: np.ndarray, toxic: np.ndarray) -> None:
        """Set the threshold with the best F1 score, and how fast the score rises around it.

        Texts that save nothing are never toxic; if no text saves anything, none is.
        """
        order = np.argsort(-savings, kind="stable")
        found = np.cumsum(toxic[order])
        f1 = 2 * found / (np.arange(1, len(order) + 1) + toxic.sum())
        f1[:-1][savings[order][:-1] == savings[order][1:]] = 0
        f1[savings[order] <= 0] = 0
        best = int(np.argmax(f1))
        if not f1[best]:
            return
        below = savings[order][best + 1] if best + 1 < len(order) else 0.0
        self.threshold = (savings[order][best] + below) / 2
        self.slope = max(1.0, fit_logistic(savings[:, None], toxic)[0])

    def score(self, savings: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (savings - self.threshold))


def _measured(docs: DataFrame, model: CompressionDistance, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns in ``row``, and the saving and score of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))

    def measure(batches):
        compressors = shared.value.compressors()
        for batch in batches:
            savings = np.array([shared.value.saving(t, compressors) for t in texts(batch["text"])], dtype=float)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(savings), pa.array(shared.value.score(savings))],
                                             ["row", "saving", "score"])

    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, saving double, score double")


def train_compression_distance(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                               key_col: str = "doc_id",
                               documents_per_class: int = 4000, toxic_words: int = 200, ordinary_words: int = 6000,
                               least_evidence: float = 13.0, few_words: int = 10, least_share: float = 0.01,
                               least_ratio: float = 10.0, window: int = 16) -> CompressionDistance:
    """Train dictionaries and calibration on about ``documents_per_class`` random documents of each label, copies counting once.

    ``labels`` gives the label of each ``key_col``.  The sample is drawn there
    first, so only its own texts are moved.

    Two thirds of the sample give the dictionaries, the rest the calibration, so
    that it sees savings on text the dictionaries were not made from.  A word is
    characteristic of toxic text if it occurs in two toxic documents and in
    ``least_share`` of them, if that share is ``least_ratio`` times as large as among the others, and if the
    log-likelihood ratio of the two shares reaches ``least_evidence``, which chance gives to one word in 3,000.  If no
    word does, as with very few labels, the ``few_words`` strongest ones are taken.
    Rows without a text or label are left out; without both labels every text
    scores 0.
    """
    rows = labels.where(F.col(label_col).isin(0, 1)).select(key_col, label_col)
    sizes = {int(r[0]): r[1] for r in rows.groupBy(label_col).count().collect()}
    if len(sizes) < 2:
        return CompressionDistance(b"", b"", window)
    share = F.when(F.col(label_col) == 1, documents_per_class / sizes[1]).otherwise(documents_per_class / sizes[0])
    keys = stored(rows.where(F.pmod(F.xxhash64(key_col, F.lit("toxicity")), F.lit(1 << 30)) < share * (1 << 30)),
                  "toxicity-sample")
    chosen = stored(docs.where(F.col(text_col).isNotNull()).select(key_col, text_col).join(keys, key_col)
                    .dropDuplicates([text_col])
                    .withColumn("_turn", F.row_number().over(Window.partitionBy(label_col).orderBy(F.xxhash64(text_col), text_col))),
                    "toxicity-texts")
    for_words = F.col("_turn") % 3 > 0
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (chosen.where(for_words)
             .select(label_col, F.explode(F.array_distinct(F.split(lowered, r"[\x20\x09-\x0D]+"))).alias("word"))
             .where("word != ''").groupBy("word")
             .agg(F.sum(F.col(label_col)).alias("toxic"), F.sum(1 - F.col(label_col)).alias("ordinary")))
    in_class = {k: min(n, documents_per_class) * 2 / 3 + 1 for k, n in sizes.items()}
    expected = in_class[1] / (in_class[0] + in_class[1])
    seen_in = F.col("toxic") + F.col("ordinary")
    part = lambda n, share: F.when(n > 0, n * F.log(n / (seen_in * share))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), expected) + part(F.col("ordinary"), 1 - expected))
    ratio = ((F.col("toxic") + 0.5) / in_class[1]) / ((F.col("ordinary") + 0.5) / in_class[0])
    strongest = (words.where((F.col("toxic") >= max(2, least_share * in_class[1])) & (ratio > least_ratio))
                 .withColumn("evidence", evidence).orderBy(F.desc("evidence"), "word").limit(toxic_words).collect())
    clear = sum(r["evidence"] >= least_evidence for r in strongest)
    characteristic = sorted(strongest[:clear or few_words], key=lambda r: (-r["toxic"], r["word"]))
    common = (words.where((F.col("ordinary") > 2) & (ratio < 2))
              .orderBy(F.desc("ordinary"), "word").limit(ordinary_words).collect())
    joined = lambda found: b"".join(r["word"].encode() + b" " for r in reversed(found))
    model = CompressionDistance(joined(common), joined(characteristic), window)
    seen = _measured(chosen.where(~for_words), model, text_col, [label_col]).select(
        F.col("row")[label_col].alias("label"), "saving").collect()
    if len({r["label"] for r in seen}) == 2:
        model.calibrate(np.array([r["saving"] for r in seen]), np.array([float(r["label"]) for r in seen]))
    return model


def score_toxicity(docs: DataFrame, model: CompressionDistance, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs``, from the whole text alone.

    Null and empty texts get the score of a text with nothing toxic in it.
    Columns of ``docs`` with the new names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    return _measured(docs, model, text_col, keep).select(
        *[F.col("row")[c].alias(c) for c in keep], "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity(spark, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = train_compression_distance(docs.where("NOT held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
