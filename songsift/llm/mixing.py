"""Mixing sources to target weights by repeating documents a random number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.llm.storage import stored

LARGEST_RATE = 64  # mean of a single draw


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on the hash of ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / float(1 << 53)


def _poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities P(0), P(0..1), ... for ``rate``, up to where they end in double precision."""
    last = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda so_far, k: F.struct(
            (so_far["log_factorial"] + F.log(k.cast("double"))).alias("log_factorial"),
            F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(
                k * F.log(rate) - rate - so_far["log_factorial"] - F.log(k.cast("double"))))).alias("steps")),
        lambda done: done["steps"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeat documents so that each source has its target share of the text, and shuffle them.

    ``weights`` gives the target share of each source in characters, relative to
    the others; by default all sources weigh the same.  The result has about
    ``epochs`` times the characters of ``docs``.  Every document is repeated a
    Poisson number of times, whose mean is the target size of its source over the
    size it has.  The number comes from inverting the distribution at a hash of id
    and ``seed``, so the same documents give the same mixture.  A mean over ``LARGEST_RATE`` is the
    sum of several smaller draws, so the work grows with the copies made and not faster.

    Returns the columns of ``docs`` and ``copy`` (from 1; a column of this name is
    replaced), in random order within and across partitions.  A null source is a
    source of its own, with weight 1 by default and 0 if ``weights`` are given, as
    other sources that they don't name.  A source without any text is left out.
    Documents without an id draw by their text.  Repeated rows get the same number.
    """
    size = F.coalesce(F.length(text_col), F.lit(0))
    sizes = docs.groupBy(F.col(source_col).alias("name")).agg(F.sum(size).cast("double").alias("chars"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("name") == name, float(value)).otherwise(weight)
    weighed = stored(sizes.where("chars > 0").withColumn("weight", weight).where("weight > 0"), "source-sizes")
    total = weighed.agg(F.sum("weight")).first()[0]
    chars = docs.agg(F.sum(size)).first()[0] or 0
    rate = F.col("weight") / F.lit(total or 1.0) * F.lit(float(chars) * epochs) / F.col("chars")
    draws = F.ceil(rate / LARGEST_RATE)
    rates = stored(weighed.select("name", draws.alias("draws"), _poisson_steps(rate / draws).alias("steps")), "source-rates")
    columns = [c for c in docs.columns if c != "copy"]
    # kept apart in a struct, no column of the documents can clash with those used here
    rows = docs.select(F.struct(*columns).alias("doc"))
    given, text = F.col("doc")[id_col], F.col("doc")[text_col]
    name = F.when(given.isNull(), F.xxhash64(text, F.lit("text"))).otherwise(F.xxhash64(given))
    times = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("draws")), F.lit(0), lambda sum_, i: sum_ + F.size(
        F.filter("steps", lambda step: step <= _uniform(F.lit(seed), F.col("id"), i))))
    return (rows.join(rates, F.col("doc")[source_col].eqNullSafe(F.col("name"))).withColumn("id", name)
            .withColumn("times", times).where("times > 0")
            .select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "copy")).repartition("place").sortWithinPartitions("place")
            .select(*[F.col("doc")[c].alias(c) for c in columns], "copy"))


def source_mixture(spark, root: str) -> DataFrame:
    """All sources mixed to equal shares of the text."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
