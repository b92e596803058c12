"""Songs that are chosen together after the same searches."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id


def songs_chosen_together(logs: DataFrame, one_in: int = 500) -> DataFrame:
    """Sets of two or more songs that at least two, and one in ``one_in``, baskets hold.

    A basket holds the songs chosen after one query on one day.  Songs that are too rare to be in any
    such set are left out first, which keeps the baskets of very busy queries small.
    """
    chosen = logs.where(F.col("q").isNotNull() & F.col("id").isNotNull()).select("dt", "q", "id").distinct()
    entries = chosen.select("dt", query_id("q").alias("queryid"), "id").distinct()
    baskets = entries.select("dt", "queryid").distinct().count()
    least = max(2, -(-baskets // one_in))
    frequent = entries.groupBy("id").count().where(F.col("count") >= least).select("id")
    sets = (entries.join(frequent, "id").groupBy("dt", "queryid").agg(F.collect_list("id").alias("items"))
            .where(F.size("items") > 1))
    kept = sets.count()
    if not kept:
        return sets.select(F.col("items").alias("songs"), F.lit(0).cast("long").alias("baskets")).where("false")
    # the share lies half a basket low, so that rounding can't lose a set
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / kept)).fit(sets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("songs"), F.col("freq").alias("baskets"))
