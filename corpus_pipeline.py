"""A training corpus from raw documents.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet in between, so a lost executor costs the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.llm.contamination import benchmark_matches
from songsift.llm.language import predict_language, train_context_trees, with_letters
from songsift.llm.mixing import mix_sources
from songsift.llm.simhash import simhash_groups
from songsift.llm.storage import stored
from songsift.llm.substring import remove_repeated_passages


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns an operator needs, and all others under names that can't clash with those it adds."""
    return docs.select(*used, *[F.col(c).alias(f"_kept_{i}") for i, c in enumerate(docs.columns) if c not in used])


def _whole(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, with their names and in their order."""
    return rows.select(*[F.col(c if c in used else f"_kept_{i}").alias(c) for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told because they hold no letter.

    All others stay, also if no document names its language to learn from.
    """
    trees = train_context_trees(docs)
    if not trees.languages:
        return with_letters(docs)
    return _whole(predict_language(_apart(docs, "text"), trees).where("score > 0"), docs, "text")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by a number of their own, so one of repeated rows stays,
    and so do different texts under one id.  A row without an id goes only if a
    near copy of it stays.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    groups = simhash_groups(rows.select("row", "doc.text"), "row").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once."""
    used = ("doc_id", "text", "n_chars")
    cut = remove_repeated_passages(_apart(docs, *used))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return _whole(cut.withColumn("n_chars", size), docs, *used)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark of five words or more, edits included.

    Shorter items are everyday phrases that clean documents hold too.  Documents are told apart by
    their text, so missing and repeated ids don't matter.
    """
    text = F.xxhash64("text")
    found = benchmark_matches(docs.select(text.alias("found"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"),
                              "found", least_words=5)
    contaminated = stored(found.select("found").distinct(), "contaminated")
    return _whole(_apart(docs, "text").join(contaminated, text == F.col("found"), "left_anti"), docs, "text")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that all sources have equal shares of the text, in random order."""
    used = ("doc_id", "text", "source")
    return _whole(mix_sources(_apart(docs, *used)), docs, *used)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents below ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
