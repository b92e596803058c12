"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts holds how often each byte followed
each context of up to ``order`` bytes.  The code length of a text under a
language is what an arithmetic coder with these frozen counts would need: a byte
seen after the longest known context costs its share there, and any other byte
costs an escape and is looked up after the context shortened by one.  The
language with the shortest code wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.words import texts

BLOCK_BYTES = 1 << 18
LETTER = re.compile(r"[^\W\d_]")


def _prepared(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").lower().encode()


def has_letter(text: bytes | None) -> bool:
    return bool(text) and LETTER.search(text.decode("utf-8", "replace")) is not None


class ContextTrees:
    """Code lengths in bits of every byte string of up to ``order`` + 1 bytes seen in training.

    One tree holds the strings of all languages; ``bits`` has a column for each.
    ``children[node, symbol]`` is the node of a string with one byte added, or 0.
    """

    def __init__(self, counts: dict[tuple[bytes, str], int], order: int):
        self.order = order
        self.languages = sorted({language for _, language in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        strings = sorted({s for s, _ in counts}, key=lambda s: (len(s), s))
        nodes = {b"": 1} | {s: i + 2 for i, s in enumerate(strings)}
        symbols = sorted({s[0] for s in strings if len(s) == 1})
        self.symbol = np.zeros(256, dtype=np.int64)
        self.symbol[symbols] = np.arange(1, len(symbols) + 1)
        inner = 2 + sum(len(s) <= order for s in strings)
        self.children = np.zeros((inner, len(symbols) + 1), dtype=np.int32)
        seen = np.zeros((len(nodes) + 1, len(self.languages)))
        for (s, language), n in counts.items():
            seen[nodes[s], column[language]] = n
        parent, shorter = np.zeros(len(seen), dtype=np.int64), np.zeros(len(seen), dtype=np.int64)
        for s in strings:
            parent[nodes[s]], shorter[nodes[s]] = nodes[s[:-1]], nodes[s[1:]]
            self.children[nodes[s[:-1]], self.symbol[s[-1]]] = nodes[s]
        total, kinds = np.zeros_like(seen), np.zeros_like(seen)
        np.add.at(total, parent[2:], seen[2:])
        np.add.at(kinds, parent[2:], seen[2:] > 0)
        known = np.maximum(total + kinds, 1)
        self.escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / known), 0.0)
        self.bits = np.zeros_like(seen)
        unseen = np.full(len(self.languages), 8.0)
        for length in range(1, order + 2):
            here = np.array([nodes[s] for s in strings if len(s) == length], dtype=np.int64)
            after = parent[here]
            below = self.bits[shorter[here]] if length > 1 else unseen
            coded = -np.log2(np.maximum(seen[here], 1) / known[after])
            self.bits[here] = np.where(seen[here] > 0, coded, self.escape[after] + below)

    def code_lengths(self, texts_: list[bytes]) -> np.ndarray:
        """Bits needed for each text under each language."""
        lead = b"\n" * self.order
        data = np.frombuffer(lead + lead.join(texts_), dtype=np.uint8)
        symbols = self.symbol[data]
        ends = np.cumsum([len(t) + self.order for t in texts_])
        starts = ends - [len(t) for t in texts_]
        at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
        strings = [np.ones(len(data) + 1, dtype=np.int32)]
        for k in range(self.order + 1):
            longer = np.zeros_like(strings[0])
            n = len(data) - k
            longer[:n] = self.children[strings[-1][:n], symbols[k:]]
            strings.append(longer)
        costs, left = np.zeros((len(at), len(self.languages))), np.arange(len(at))
        for length in range(self.order + 1, 0, -1):
            begins = at[left] - length + 1
            node = strings[length][begins]
            found = node > 0
            costs[left[found]] += self.bits[node[found]]
            left, begins = left[~found], begins[~found]
            if not len(left):
                break
            costs[left] += self.escape[strings[length - 1][begins]]
        costs[left] += 8.0
        bounds = np.append(0, np.cumsum(ends - starts))
        sums = np.concatenate([np.zeros((1, costs.shape[1])), np.cumsum(costs, axis=0)])
        return sums[bounds[1:]] - sums[bounds[:-1]]


def train_context_trees(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = 3,
                        documents_per_language: int = 400, key_col: str = "doc_id") -> ContextTrees:
    """Count byte contexts in about ``documents_per_language`` random documents of each language.

    Rows without a text or language are not learned from.  The sample is chosen
    by a hash of ``key_col``, which plays no other part; the counts are summed by
    Spark, and only they reach the driver.  They are bounded by the sample.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    shares = {r[0]: min(1.0, documents_per_language / r[1]) for r in rows.groupBy(lang_col).count().collect()}
    if not shares:
        return ContextTrees({}, order)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(lang_col))
    chosen = rows.where(F.pmod(F.xxhash64(key_col, F.lit("language")), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches):
        for batch in batches:
            found: dict[str, list[bytes]] = {}
            for text, language in zip(texts(batch["text"]), batch["language"].to_pylist()):
                found.setdefault(language, []).append(b"\n" * order + _prepared(text))
            for language, parts in found.items():
                data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
                for length in range(1, order + 2):
                    packed = np.zeros(len(data) - length + 1, dtype=np.uint64)
                    for k in range(length):
                        packed = (packed << np.uint64(8)) | data[k:len(data) - length + 1 + k]
                    strings, seen = np.unique(packed, return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "string": [int(s).to_bytes(length, "big") for s in strings], "language": [language] * len(strings),
                        "n": seen}, schema=pa.schema([("string", pa.binary()), ("language", pa.string()), ("n", pa.int64())]))

    counts = (chosen.select(F.col(text_col).alias("text"), F.col(lang_col).alias("language"))
              .mapInArrow(count, "string binary, language string, n long").groupBy("string", "language").agg(F.sum("n")))
    return ContextTrees({(bytes(s), language): n for s, language, n in counts.collect()}, order)


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs``, from the whole text alone.

    ``score`` (0 to 1) weighs the best language against the others by their mean
    code lengths, as if for 24 bytes of text.  Texts that are null or hold no letter,
    and all texts if nothing was learned, get ``und`` with score 0.  Columns of
    ``docs`` with the new names are replaced; ties go to the first language name.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))

    def predict(batches):
        for batch in batches:
            trees = model.value
            guesses, scores, rates = ["und"] * batch.num_rows, np.zeros(batch.num_rows), [None] * batch.num_rows
            block, size = [], 0
            given = texts(batch["text"])
            for i, text in enumerate([*given, None]):
                if i < len(given) and trees.languages and has_letter(text):
                    block.append((i, _prepared(text)))
                    size += len(text)
                if block and (size > BLOCK_BYTES or i == len(given)):
                    for (j, t), bits in zip(block, trees.code_lengths([t for _, t in block])):
                        best = int(np.argmin(bits))
                        guesses[j], rates[j] = trees.languages[best], float(bits[best] / len(t))
                        scores[j] = 1 / np.exp2((bits[best] - bits) / len(t) * 24).sum()
                    block, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(guesses), pa.array(scores), pa.array(rates, pa.float64())],
                ["row", "lang_pred", "score", "bits_per_byte"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(predict, f"row {kind}, lang_pred string, score double, bits_per_byte double").select(
        *[F.col("row")[c].alias(c) for c in keep], "lang_pred", "score", "bits_per_byte")


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds a letter of any script."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([has_letter(t) for t in texts(batch[text_col])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out_from_training(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: whether a document is kept from training to measure accuracy."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def language_id(spark, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = held_out_from_training(spark.read.parquet(f"{root}/documents.parquet"))
    trees = train_context_trees(docs.where("NOT held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), trees).drop("text", "bits_per_byte")
