"""Approximate reports over the search log and the training samples."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from songsift.jobs.training import training_samples
from songsift.plans import sketches
from songsift.session import scratch_path
from songsift.sources.sinks import write_parquet
from songsift.sources.tables import read_action_log


def approx_distinct_users_per_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per sample query id text."""
    return sketches.approx_distinct_users_per_query(training_samples(spark, root))


def approx_daily_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the per-record total per log day."""
    return sketches.approx_daily_total_quantiles(read_action_log(spark, root))


def approx_heavy_queries(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Query ids with at least ``min_share`` of the log's records, in one bounded pass."""
    return sketches.approx_heavy_queries(read_action_log(spark, root), min_share)


def approx_distinct_queries_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct query ids per log day."""
    return sketches.approx_distinct_queries_per_day(read_action_log(spark, root))


def new_and_returning_queries(spark: SparkSession, root: str, ranges: list[tuple[_dt.date, _dt.date]] | None = None,
                              summaries: str | None = None) -> DataFrame:
    """Distinct, new and returning queries of each day range, answered from stored daily summaries.

    The summaries are written to ``summaries``, by default a new folder below the shared checkpoint folder, and
    read back; ``plans.sketches.new_and_returning_queries`` answers further ranges from them without the log.
    """
    path = summaries or scratch_path(spark, "daily-query-summaries")
    write_parquet(sketches.daily_query_summaries(read_action_log(spark, root)), path)
    return sketches.new_and_returning_queries(spark.read.parquet(path), ranges)
