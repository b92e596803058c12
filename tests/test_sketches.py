"""Approximate reports against exact counts computed with plain aggregates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from songsift.functions.queryid import query_id
from songsift.jobs import sketches, training
from songsift.sources.tables import read_action_log


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_heavy_queries_bounds(spark):
    logs = read_action_log(spark, _root())
    keyed = logs.where(F.col("q").isNotNull()).select(query_id("q").alias("queryid"))
    n = keyed.count()
    exact = {r.queryid: r["count"] for r in keyed.groupBy("queryid").count().collect()}
    got = {r.queryid: r.est_rows for r in sketches.approx_heavy_queries(spark, _root()).collect()}
    for qid, c in exact.items():
        if c >= 0.001 * n:
            assert qid in got
        if c < 0.0005 * n:
            assert qid not in got
    for qid, est in got.items():
        assert abs(est - exact[qid]) <= 0.0005 * n


def test_heavy_queries_over_many_partitions(spark):
    logs = read_action_log(spark, _root()).repartition(40)
    from songsift.plans.sketches import approx_heavy_queries
    keyed = logs.where(F.col("q").isNotNull()).select(query_id("q").alias("queryid"))
    n = keyed.count()
    exact = {r.queryid: r["count"] for r in keyed.groupBy("queryid").count().collect()}
    got = {r.queryid: r.est_rows for r in approx_heavy_queries(logs).collect()}
    assert {q for q, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(abs(e - exact[q]) <= 0.0005 * n for q, e in got.items())


def test_distinct_counts_close(spark):
    samples = training.training_samples(spark, _root())
    exact = {r.queryid: r.u for r in samples.groupBy("queryid").agg(
        F.count_distinct("uid").alias("u")).collect()}
    got = {r.queryid: r.users for r in sketches.approx_distinct_users_per_query(spark, _root()).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())
    logs = read_action_log(spark, _root()).where(F.col("q").isNotNull())
    exact_days = {r.dt: r.c for r in logs.select("dt", query_id("q").alias("i")).groupBy("dt").agg(
        F.count_distinct("i").alias("c")).collect()}
    for r in sketches.approx_distinct_queries_per_day(spark, _root()).collect():
        assert abs(r.queries - exact_days[r.dt]) <= 0.03 * exact_days[r.dt]


def test_quantile_ranks(spark):
    logs = read_action_log(spark, _root())
    totals = logs.select("dt", F.coalesce(F.col("anttypes.total"), F.lit(0.0)).alias("t"))
    by_day = {}
    for r in totals.collect():
        by_day.setdefault(r.dt, []).append(r.t)
    for r in sketches.approx_daily_total_quantiles(spark, _root()).collect():
        vals = sorted(by_day[r.dt])
        n = len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
