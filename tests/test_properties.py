"""Property tests: column functions against small Python models, and plans
that must not depend on how the input is partitioned."""

from __future__ import annotations

import os

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from songsift.functions.clients import classify_client
from songsift.jobs import search_log, training
from songsift.plans import query_features
from songsift.plans import training as training_plans
from songsift.plans.users import tag_vectors
from songsift.schemas import TAG_VOCABULARY

NAMES = ["iphone", "iPhone", "android", "ANDROID", "androidtv", "iphone_x", " iphone", "pc", "ipad", ""]


def client_model(lst: str, ignore_case: bool) -> str:
    text = lst.lower() if ignore_case else lst
    for entry in text.split(","):
        for platform in ("iphone", "android"):
            if entry.startswith(platform):
                return platform
    return "other"


@settings(max_examples=1, deadline=None, phases=[Phase.generate])
@given(st.lists(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(["0.1", "1", ""])),
                         max_size=5), min_size=60, max_size=60))
def test_classify_client_matches_model(spark, lists):
    texts = [",".join(f"{n}:{w}" if w else n for n, w in entries) for entries in lists]
    df = spark.createDataFrame([(t,) for t in texts], "l string")
    rows = df.select("l", classify_client("l").alias("s"),
                     classify_client("l", ignore_case=True).alias("f")).collect()
    for r in rows:
        assert r.s == client_model(r.l, False) and r.f == client_model(r.l, True)


TAGS = list(TAG_VOCABULARY[:6]) + ["R&B/Soul_96", "unknown_1", ""]


@settings(max_examples=1, deadline=None, phases=[Phase.generate])
@given(st.lists(st.lists(st.tuples(st.sampled_from(TAGS), st.sampled_from(["0.25", "0.5", "1", "0"]),
                                   st.sampled_from(["", ":x"])), max_size=6),
                min_size=40, max_size=40))
def test_tag_vectors_match_model(spark, lists):
    lines = []
    for i, entries in enumerate(lists):
        body = ",".join(f"{t}:{s}{extra}" for t, s, extra in entries)
        lines.append(f"u{i}\t{body}")
    got = {r[0]: list(r[1:]) for r in tag_vectors(
        spark.createDataFrame([(v,) for v in lines], "value string")).rows.collect()}
    for i, entries in enumerate(lists):
        if not entries:
            # "u\t" loses its empty list with the trailing tab: too few fields
            assert f"u{i}" not in got
            continue
        want = {t: 0.0 for t in TAG_VOCABULARY}
        for t, s, _ in entries:
            if t in want:
                want[t] = float(s)
        assert got[f"u{i}"] == [want[t] for t in TAG_VOCABULARY]


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_query_features_do_not_depend_on_partitioning(spark):
    logs = spark.read.parquet(f"{_root()}/action_log.parquet")
    window = query_features.window_logs(logs, "2024-03-31", 7)
    one = rows_of(query_features.query_action_features(window))
    many = rows_of(query_features.query_action_features(window.repartition(13, "arrived_at")))
    assert one == many


def test_training_table_keeps_rows_with_unique_feature_keys(spark):
    samples = training.training_samples(spark, _root())
    clients = training.user_client_features(spark, _root()).dropDuplicates(["uid"])
    profiles = training.user_profile_features(spark, _root()).dropDuplicates(["uid"])
    qf = search_log.query_action_features(spark, _root(), ordered=False)
    out = training_plans.samples_with_features(samples, clients, profiles, qf)
    assert out.count() == samples.count()
    assert out.where(F.col("uid").isNull()).count() == 0
