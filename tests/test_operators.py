"""Relational operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from songsift.operators import (asc, attach_features, cohort_feature_rows, cohort_lookup, desc,
                                distinct_keys, drop_incomplete, fill_defaults, filter_change_feed,
                                filter_recent, filter_valid, lookup_inner, mean_by_key,
                                project_fields, resolve_id_collisions, sort_by_score,
                                top_k_per_group, top_per_group)


def test_projection_and_filters(spark):
    df = spark.createDataFrame([Row(id=1, s=Row(a=2, b=3), valid=99), Row(id=0, s=Row(a=5, b=6), valid=99),
                                Row(id=2, s=Row(a=7, b=8), valid=None)])
    assert [tuple(r) for r in project_fields(df, ["id", "s.b"]).collect()] == [(1, 3), (0, 6), (2, 8)]
    assert project_fields(df, ["s.a"]).columns == ["a"]
    assert [r.id for r in filter_valid(df, "valid", ["id"]).collect()] == [1]
    feed = spark.createDataFrame([Row(op="ADD", d=Row(Valid=99)), Row(op="add", d=Row(Valid=99)),
                                  Row(op="ADD", d=Row(Valid=None))])
    assert filter_change_feed(feed, payload="d").count() == 1
    now = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    ms = spark.createDataFrame([(int(dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc).timestamp() * 1000) - 1,),
                                (int(now.timestamp() * 1000),)], "t bigint")
    assert filter_recent(ms, "t", 1, now).count() == 1


def test_fill_and_drop(spark):
    df = spark.createDataFrame([(None, None, "x"), (1.0, "a", None)], "m double, s string, t string")
    filled = fill_defaults(df, {"m": 0, "s": "other"}).collect()
    assert [tuple(r) for r in filled] == [(0.0, "other", "x"), (1.0, "a", None)]
    assert drop_incomplete(df).count() == 0
    assert drop_incomplete(df, ["t"]).count() == 1


def test_joins(spark):
    facts = spark.createDataFrame([("u1", 1), ("u2", 2), ("u3", 9)], "uid string, k int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "id int, name string")
    assert lookup_inner(facts, dim, "k", "id", ["name"]).count() == 3
    feats = spark.createDataFrame([("u1", "x"), ("u1", "y")], "uid string, f string")
    attached = attach_features(facts, [(feats, "uid", ["f"])])
    assert attached.count() == 4 and attached.where(F.col("f").isNull()).count() == 2
    keys = spark.createDataFrame([("u1",), ("u9",)], "uid string")
    kept = sorted(tuple(r) for r in cohort_lookup(keys, feats, "uid", {"f": "none"}).collect())
    assert kept == [("u1", "x"), ("u1", "y"), ("u9", "none")]
    lost = sorted(cohort_feature_rows(keys, feats, "uid").collect(), key=str)
    assert sum(r.uid is None for r in lost) == 1 and len(lost) == 3


def test_aggregates_and_selection(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, 3.0), ("b", None, 3.0),
                                ("b", 5, 3.0), (None, 7, 1.0)], "q string, id int, total double")
    means = {(r.q, r.id): (r.n, r.total) for r in mean_by_key(df, ["q", "id"], ["total"], "n").collect()}
    assert means[("a", 1)] == (2, 3.0)
    assert distinct_keys(df, "q").count() == 3
    best = {r.q: r.id for r in top_per_group(df, ["q"], [*desc("total"), *asc("id")]).collect()}
    assert best == {"a": 1, "b": 5, None: 7}
    top2 = top_k_per_group(df, ["q"], [F.col("total").desc(), F.col("id").asc()], 2)
    assert top2.where(F.col("q") == "a").count() == 2
    ids = spark.createDataFrame([(1, "b", 3.0), (1, "a", 3.0), (2, None, 1.0), (2, "c", 1.0)],
                                "queryid int, q string, total double")
    won = {r.queryid: (r.q, r.rank_by_queryid) for r in resolve_id_collisions(ids, "queryid", "total", "q").collect()}
    assert won == {1: ("a", 1), 2: ("c", 1)}
    ordered = [r.q for r in sort_by_score(ids, "total", "q").collect()]
    assert ordered == ["a", "b", "c", None]
