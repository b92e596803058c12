"""Approximate aggregates with bounded memory per group.

* distinct counts use HyperLogLog sketches, which start small and grow with the
  number of distinct values,
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
* summaries that are stored and combined later are theta sketches, which also
  support differences,
* heavy hitters use a frequent-items sketch (``approx_top_k``) with a fixed
  number of counters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id


def approx_distinct_users_per_query(samples: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct users per sample query id text."""
    return samples.groupBy("queryid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_buckets)).alias("users"))


def approx_daily_total_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the per-record total per day
    (null totals count as 0).  Rank error is at most ``1 / accuracy`` of the rows."""
    total = F.coalesce(F.col("anttypes.total"), F.lit(0.0))
    q = F.percentile_approx(total, [0.5, 0.9, 0.99], accuracy)
    return logs.groupBy("dt").agg(q.alias("_q")).select(
        "dt", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_queries_per_day(logs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct query ids among the non-null texts of each day."""
    texts = logs.where(F.col("q").isNotNull()).select("dt", "q").distinct()
    keyed = texts.select("dt", query_id("q").alias("queryid"))
    return keyed.groupBy("dt").agg(F.approx_count_distinct("queryid", rsd).alias("queries"))


def approx_heavy_queries(logs: DataFrame, min_share: float = 0.001, max_error_share: float = 0.00025) -> DataFrame:
    """Query ids holding at least ``min_share`` of the non-null-text records.

    One pass over the log: each task keeps a bounded number of counters, and
    estimates are off by at most ``max_error_share`` of all rows.  Ids are
    reported when the estimate reaches ``min_share - max_error_share``, so every
    id at or above ``min_share`` appears and none below ``min_share - 2 *
    max_error_share``.
    """
    counters = int(3.5 / max_error_share)
    most = int(1 / (min_share - 2 * max_error_share)) + 1
    keyed = logs.where(F.col("q").isNotNull()).select(query_id("q").alias("queryid"))
    top = keyed.agg(F.expr(f"approx_top_k(queryid, {most}, {counters})").alias("top"), F.count("*").alias("rows"))
    return top.select("rows", F.inline("top").alias("queryid", "est_rows")).where(
        F.col("est_rows") >= F.lit(min_share - max_error_share) * F.col("rows")).select("queryid", "est_rows")


def daily_query_summaries(logs: DataFrame, log_entries: int = 14) -> DataFrame:
    """One sketch of bounded size per log day, from which the distinct query ids of any set of days follow."""
    texts = logs.where(F.col("q").isNotNull()).select("dt", "q").distinct()
    return texts.groupBy("dt").agg(F.theta_sketch_agg(query_id("q"), log_entries).alias("queries"))


def new_and_returning_queries(summaries: DataFrame, ranges: list[tuple[_dt.date, _dt.date]] | None = None,
                              log_entries: int = 14) -> DataFrame:
    """Approximate distinct queries of each day range, and how many of them no earlier day holds.

    ``summaries`` holds one row per day from :func:`daily_query_summaries`; the log itself isn't read.
    Without ``ranges`` there is one per week from Monday to Sunday with a summary.  Ranges may overlap.  The
    standard error is about 1 / sqrt(2 ** log_entries) of all queries up to the end of a range.
    """
    if ranges is None:
        weeks = summaries.select(F.trunc("dt", "week")).distinct().collect()
        ranges = [(monday, monday + _dt.timedelta(days=6)) for (monday,) in weeks]
    if not ranges:
        return summaries.sparkSession.createDataFrame(
            [], "first_day date, last_day date, queries long, new_queries long, returning_queries long")
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in dict.fromkeys(ranges)])
    reached = summaries.withColumn("range", F.explode(F.filter(asked, lambda r: r["last_day"] >= F.col("dt"))))
    inside = F.col("dt") >= F.col("range.first_day")
    merged = reached.groupBy("range").agg(
        F.theta_union_agg(F.when(inside, F.col("queries")), log_entries).alias("within"),
        F.theta_union_agg(F.when(~inside, F.col("queries")), log_entries).alias("before"))
    counted = merged.select("range.*", F.theta_sketch_estimate("within").alias("queries"),
                            F.theta_sketch_estimate(F.theta_difference("within", "before")).alias("new_queries"))
    new = F.least("new_queries", "queries")
    return counted.select("first_day", "last_day", "queries", new.alias("new_queries"), (F.col("queries") - new).alias("returning_queries"))
