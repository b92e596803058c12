"""Shapes of physical plans: pushdown, pruning, no Python evaluation, shuffles."""

from __future__ import annotations

import os
import re

import pytest

from pyspark.sql import functions as F

from conftest import data_root
from songsift.jobs import catalog, charts, corrections, search_log, training, users
from songsift.plans import related
from songsift.plans import training as plans
from songsift.schemas import METRICS


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def _root():
    return os.path.join(data_root(), "sf0.01")


JOBS = {
    "query_action_features": search_log.query_action_features,
    "samples_with_features": training.samples_with_features,
    "cohort_user_tags": training.cohort_user_tags,
    "daily_query_volume": search_log.daily_query_volume,
    "user_top_tags": users.user_top_tags,
    "song_catalog_wide": catalog.song_catalog_wide,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, name):
    text = plan_text(JOBS[name](spark, _root()))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_query_features_window_pushed_and_one_range_shuffle(spark):
    text = plan_text(search_log.query_action_features(spark, _root()))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(dt,2024-03-25\).*"
                     r"LessThanOrEqual\(dt,2024-03-31\)", text)
    assert text.count("rangepartitioning") == 1
    assert "arrived_at" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_catalogue_filters_pushed(spark):
    albums = plan_text(catalog.recent_albums(spark, _root()))
    assert re.search(r"PushedFilters: \[.*EqualTo\(valid,99\)", albums)
    assert re.search(r"GreaterThan\(id,0\)", albums)
    assert re.search(r"GreaterThanOrEqual\(publishtime,\d+\)", albums)
    songs = plan_text(catalog.song_durations(spark, _root()))
    assert re.search(r"PushedFilters: \[.*EqualTo\(valid,99\).*GreaterThan\(albumid,0\)", songs)


def test_feed_scan_prunes_unused_columns(spark):
    text = plan_text(catalog.artist_aliases(spark, _root()))
    schema_line = text.split("ReadSchema:")[1].splitlines()[0]
    assert "ts" not in schema_line.replace("dataFields", "")


def test_line_parsing_has_no_shuffle(spark):
    for df in (training.training_samples(spark, _root()),
               training.user_client_features(spark, _root()),
               training.user_profile_features(spark, _root())):
        assert "Exchange" not in plan_text(df)


def test_partitioned_log_prunes_day_folders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    logs = spark.read.parquet(f"{_root()}/action_log.parquet")
    logs.write.partitionBy("dt").parquet(os.path.join(root, "action_log.parquet"))
    df = search_log.trailing_day_scan(spark, root, "2024-03-31", 7)
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[.*dt#\d+ >= 2024-03-25.*dt#\d+ <= 2024-03-31", text)
    assert df.count() == search_log.trailing_day_scan(spark, _root(), "2024-03-31", 7).count()
    flat = search_log.query_action_features(spark, _root())
    parted = search_log.query_action_features(spark, root)
    assert flat.collect() == parted.collect()


def test_hot_user_and_hot_query_are_split(spark, scratch_dir):
    """Made-up samples: one user and one query hold most rows; all three joins split them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {k: spark.conf.get(k) for k in settings}
    ids = spark.range(0, 60_000, 1, 16)
    hot = F.col("id") % 5 < 4
    samples = ids.select(F.when(hot, "hot").otherwise(F.col("id").cast("string")).alias("uid"),
                         F.when(hot, "97").otherwise(F.col("id").cast("string")).alias("queryid"),
                         F.sha2(F.col("id").cast("string"), 256).alias("label"))
    users = ids.select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("uid"),
                       F.lit("x").alias("client"), F.lit("1").alias("gender"))
    stored = os.path.join(scratch_dir, "features")
    ids.select(F.col("id").cast("int").alias("queryid"), *[F.lit(1.0).alias(m) for m in METRICS]).write.parquet(stored)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        table = plans.samples_with_features(samples, users.select("uid", "client"), users.select("uid", "gender"),
                                            spark.read.parquet(stored))
        assert len(table.collect()) == 60_000
        final = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("SortMergeJoin(skew=true)") == 3
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_backfill_copies_are_not_shuffled(spark):
    # one shuffle sums the log per day, one gathers the sums by query; the copies for the end dates stay in place
    text = plan_text(search_log.query_features_backfill(spark, _root()))
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 2


def test_late_correction_copies_are_not_shuffled(spark):
    text = plan_text(corrections.late_feature_correction(spark, _root()))
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 2


def test_related_queries_are_ranked_in_one_shuffle(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(50)], "queryid int, vector array<float>")
    assert len(re.findall(r"Arguments: hashpartitioning", plan_text(related.nearest_queries(vectors)))) == 1


@pytest.mark.parametrize("job", [search_log.log_repeat_report, search_log.daily_query_volume, search_log.action_log_ingest,
                                 charts.query_completions])
def test_log_records_are_compared_after_the_shuffle(spark, job):
    # before it, nearly every record of an input split would stay in the task's memory
    tree = plan_text(job(spark, _root())).split("(1) Scan")[0]
    assert "Aggregate" in tree and "Aggregate" not in tree.rsplit("Exchange", 1)[1]


def test_samples_are_not_shuffled_by_song(spark):
    # songs join the queries, so the last shuffle of the samples is the one by query id
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = training.training_table_with_taste(spark, _root())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"Exchange hashpartitioning\((\w+)#", plan)[1] == "_qid"
