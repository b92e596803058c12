"""Per-query action features from the search log.

For a window of log days the log is reduced to mean action counters per
(raw query text, item), the best item of each text is kept, texts are keyed
by the 31-bit query id, and when several texts share an id (case variants
or true hash collisions) the busiest one wins.

Shuffle plan of :func:`query_action_features`: one partial+final aggregate on
(q, id), one on q, one on queryid over one row per text, then a range sort
of the result.  The hot query text that holds a large share of the log is
reduced by map-side partial aggregation before every shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id
from songsift.operators.features import assign_query_ids
from songsift.operators.relational import (asc, desc, mean_by_key, resolve_id_collisions,
                                           sort_by_score, top_k_per_group, top_per_group)
from songsift.schemas import METRICS
from songsift.sources.days import scan_trailing_days


def flatten_counters(logs: DataFrame, fill_zero: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """``dt, id, q``, the columns ``keep`` and the eight counters lifted out of ``anttypes``.

    With ``fill_zero`` a null counter becomes 0, so it counts in means.
    """
    def counter(m: str):
        c = F.col("anttypes")[m]
        return (F.coalesce(c, F.lit(0.0)) if fill_zero else c).alias(m)
    return logs.select("dt", "id", "q", *keep, *[counter(m) for m in METRICS])


def window_logs(logs: DataFrame, end_date: str | _dt.date, days: int,
                skip_missing: bool = False) -> DataFrame:
    """Log rows of the ``days`` days ending at ``end_date``."""
    return scan_trailing_days(logs, end_date, days, skip_missing=skip_missing)


def query_item_means(logs_in_window: DataFrame) -> DataFrame:
    """Row count and mean counters per (q, id) as stored; nulls are group values,
    null counters count as 0, repeated rows count each time."""
    flat = flatten_counters(logs_in_window)
    return mean_by_key(flat, ["q", "id"], METRICS, count_col="n").select("q", "id", "n", *METRICS)


def top_item_per_query(means: DataFrame) -> DataFrame:
    """Per raw text the (q, id) group with the highest mean total; ties to the
    smaller id, null id last."""
    best = top_per_group(means.select("q", "id", *METRICS), ["q"],
                         [*desc("total"), *asc("id")])
    return best.select("q", "id", *METRICS)


def query_action_features(logs_in_window: DataFrame, ordered: bool = True) -> DataFrame:
    """Best item and mean counters per query id.

    The id is computed once per distinct text, after aggregation.  Per id the
    text with the highest total wins, ties to the smaller text in code-point
    order with null last; losers are dropped.  ``rank`` and
    ``rank_by_queryid`` are always 1.  With ``ordered`` the rows are sorted by
    total descending, then q.
    """
    best = top_item_per_query(query_item_means(logs_in_window))
    keyed = assign_query_ids(best, "q")
    unique = resolve_id_collisions(keyed, "queryid", "total", "q", rank_col=None)
    out = unique.select(
        "id", "q", *METRICS, "queryid",
        F.lit(1).alias("rank"), F.lit(1).alias("rank_by_queryid"),
    )
    return sort_by_score(out, "total", "q") if ordered else out


def daily_counter_sums(logs: DataFrame) -> DataFrame:
    """Records and counter sums (nulls as 0) per (dt, q, id): an additive form of
    the log from which the means of any day window follow."""
    flat = flatten_counters(logs)
    return flat.groupBy("dt", "q", "id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in METRICS])


def gathered_by_query(sums: DataFrame) -> DataFrame:
    """Additive rows with their ``queryid``, those of one id in one partition.

    All later steps of the features group by the id, so copies of the rows for many
    end dates can be made after this shuffle.  Of a frequent query it moves one row per
    day and item, however often it was searched.
    """
    return sums.withColumn("queryid", query_id("q")).repartition("queryid")


def query_action_features_from_sums(sums: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Query features from additive rows ``keys..., q, id, n, <counter sums>``.

    Rows of one (keys, q, id) are summed, means are sums divided by records,
    and the best item per text and the busiest text per id are kept as in
    :func:`query_action_features`.  ``keys`` (for example an end date) make
    independent feature tables side by side.  Rows that carry their ``queryid`` and
    are partitioned by it (:func:`gathered_by_query`) are not shuffled again.
    """
    k = list(keys)
    known = "queryid" in sums.columns
    text = [*k, "queryid", "q"] if known else [*k, "q"]
    totals = sums.groupBy(*text, "id").agg(F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in METRICS])
    means = totals.select(*text, "id", *[(F.col(m) / F.col("n")).alias(m) for m in METRICS])
    best = top_per_group(means, text, [*desc("total"), *asc("id")])
    keyed = best if known else best.withColumn("queryid", query_id("q"))
    unique = top_per_group(keyed, [*k, "queryid"], [*desc("total"), *asc("q")])
    return unique.select(*k, "id", "q", *METRICS, "queryid",
                         F.lit(1).alias("rank"), F.lit(1).alias("rank_by_queryid"))


def query_top_items(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best items per query id by mean total, ties to the smaller id.

    Texts sharing an id compete per item: the (text, item) group with the
    higher total (ties to the smaller text) represents that item.
    """
    keyed = (means.where(F.col("q").isNotNull() & F.col("id").isNotNull())
             .select("q", "id", "total").withColumn("queryid", query_id("q")))
    per_item = top_per_group(keyed, ["queryid", "id"], [*desc("total"), *asc("q")])
    top = top_k_per_group(per_item, ["queryid"],
                          [F.col("total").desc(), F.col("id").asc()], k)
    return top.select("queryid", "id", "total", F.col("rank").cast("int").alias("rank"))


def query_feature_drift(now: DataFrame, prev: DataFrame) -> DataFrame:
    """Mean total per query id in two feature tables and its change."""
    a = now.select(F.col("queryid").alias("_qa"), F.col("total").alias("total_now"))
    b = prev.select(F.col("queryid").alias("_qb"), F.col("total").alias("total_prev"))
    j = a.join(b, a["_qa"].eqNullSafe(b["_qb"]), "full_outer")
    return j.select(
        F.coalesce("_qa", "_qb").alias("queryid"), "total_now", "total_prev",
        (F.col("total_now") - F.col("total_prev")).alias("change"),
    )
