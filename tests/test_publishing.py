"""Jobs that write: file round trips, atomic publication and resumable runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from songsift.jobs import catalog, refresh, search_log, training
from songsift.sources.sinks import publish, write_csv, write_json, write_parquet
from songsift.sources.tables import scan_csv


def _root():
    return os.path.join(data_root(), "sf0.001")


def test_overwrite_keeps_only_second_write(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    write_json(spark.range(5), out, max_files=1)
    write_json(spark.range(3), out, max_files=1)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    assert sorted(r.id for r in spark.read.json(out).collect()) == [0, 1, 2]


def test_query_features_csv_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "qaf")
    search_log.write_query_action_features(spark, _root(), out)
    back = spark.read.option("header", True).csv(out)
    want = search_log.query_action_features(spark, _root())
    assert back.count() == want.count()
    assert [r.queryid for r in back.collect()] == [str(r.queryid) for r in want.collect()]


def test_training_samples_with_quarantine(spark, scratch_dir):
    out, bad = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "bad")
    training.write_training_samples(spark, _root(), out, bad)
    assert spark.read.option("header", True).csv(out).count() == \
        training.training_samples(spark, _root()).count()
    lines = spark.read.parquet(f"{_root()}/sample_lines.parquet").count()
    assert spark.read.option("header", True).csv(out).count() + \
        spark.read.option("header", True).csv(bad).count() == lines


def test_publish_is_skipped_when_complete(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    assert publish(spark, lambda p: write_parquet(spark.range(2), p), target)
    assert not publish(spark, lambda p: write_parquet(spark.range(9), p), target)
    assert spark.read.parquet(target).count() == 2


def test_backfill_equals_single_dates(spark):
    full = search_log.query_features_backfill(spark, _root(), "2024-02-27", "2024-03-02", 3)
    for day in ("2024-02-27", "2024-02-29", "2024-03-02"):
        one = search_log.query_action_features(spark, _root(), day, 3, ordered=False)
        part = full.where(F.col("end_date") == F.lit(dt.date.fromisoformat(day))).drop("end_date")
        assert sorted(rows_of(part), key=str) == sorted(rows_of(one), key=str)


def test_backfill_run_resumes(spark, scratch_dir):
    out = os.path.join(scratch_dir, "bf")
    assert search_log.run_query_features_backfill(spark, _root(), out, "2024-03-01", "2024-03-02", 2) \
        == ["2024-03-01", "2024-03-02"]
    assert search_log.run_query_features_backfill(spark, _root(), out, "2024-03-01", "2024-03-03", 2) \
        == ["2024-03-03"]
    assert spark.read.parquet(out).select("end_date").distinct().count() == 3


def test_nightly_refresh_outputs_equal_jobs(spark, scratch_dir):
    out = os.path.join(scratch_dir, "nightly")
    report = refresh.run_nightly_feature_refresh(spark, _root(), out)
    base = os.path.join(out, "end_date=2024-03-31")
    assert os.path.exists(os.path.join(base, "_SUCCESS"))
    want = training.samples_with_features(spark, _root())
    got = spark.read.parquet(os.path.join(base, "samples_with_features"))
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)
    genders = spark.read.parquet(os.path.join(base, "cohort_user_genders"))
    assert sorted(rows_of(genders), key=str) == \
        sorted(rows_of(training.cohort_user_genders(spark, _root())), key=str)
    again = refresh.run_nightly_feature_refresh(spark, _root(), out)
    assert again["rows"] == report["rows"]


def test_training_table_from_raw(spark, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    counts = refresh.run_training_table_from_raw(spark, _root(), out)
    assert set(counts) == {"sample_lines", "client_lines", "profile_lines"}
    got = spark.read.parquet(os.path.join(out, "training"))
    assert dict(got.dtypes)["total"] == "double"
    assert got.count() == refresh.training_table_from_raw(spark, _root()).count()
    write_csv(got, os.path.join(out, "csv"), max_files=1)


def test_training_and_cohort_writers(spark, scratch_dir):
    root = _root()
    out = os.path.join(scratch_dir, "swf")
    training.write_samples_with_features(spark, root, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == training.samples_with_features(spark, root).columns
    assert back.count() == training.samples_with_features(spark, root).count()
    clients, bad = os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "bad")
    training.write_cohort_user_clients(spark, root, clients, bad)
    assert spark.read.option("header", True).csv(clients).count() == \
        training.cohort_user_clients(spark, root).count()
    lines = spark.read.parquet(f"{root}/client_lines.parquet").count()
    assert spark.read.option("header", True).csv(bad).count() == \
        lines - training.user_client_features(spark, root).count()


def test_alias_table_merge_is_idempotent(spark, scratch_dir):
    from songsift.jobs import catalog
    from songsift.streaming.artists import alias_table
    table = os.path.join(scratch_dir, "aliases")
    catalog.run_artist_alias_upsert(spark, _root(), table)
    first = sorted(rows_of(alias_table(spark, table)), key=str)
    catalog.run_artist_alias_upsert(spark, _root(), table)
    assert sorted(rows_of(alias_table(spark, table)), key=str) == first
    assert first == sorted(rows_of(catalog.artist_alias_upsert(spark, _root())), key=str)


MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def test_day_directory_round_trip(spark, scratch_dir):
    from songsift.schemas import ACTION_LOG_SCHEMA
    from songsift.sources.days import (MissingDaysError, scan_leading_day_directories,
                                       scan_trailing_day_directories)
    logs = spark.read.parquet(f"{_root()}/action_log.parquet")
    folder = os.path.join(scratch_dir, "days")
    for day in ("2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"):
        part = logs.where(F.col("dt") == F.lit(dt.date.fromisoformat(day))).drop("dt")
        part.write.option("timestampFormat", MICROS).json(os.path.join(folder, day))
    got = scan_trailing_day_directories(spark, folder, "2024-02-29", 2, schema=ACTION_LOG_SCHEMA,
                                        options={"timestampFormat": MICROS})
    want = search_log.trailing_day_scan(spark, _root(), "2024-02-29", 2)
    cols = ["dt", "id", "q", "arrived_at"]
    assert sorted(rows_of(got.select(*cols)), key=str) == sorted(rows_of(want.select(*cols)), key=str)
    lead = scan_leading_day_directories(spark, folder, "2024-02-29", 2, schema=ACTION_LOG_SCHEMA)
    assert {r.dt.isoformat() for r in lead.select("dt").distinct().collect()} == {"2024-02-29", "2024-03-01"}
    with pytest.raises(MissingDaysError):
        scan_trailing_day_directories(spark, folder, "2024-03-02", 2, schema=ACTION_LOG_SCHEMA)
    assert scan_trailing_day_directories(spark, folder, "2024-03-02", 2, schema=ACTION_LOG_SCHEMA,
                                         skip_missing=True).count() == \
        logs.where(F.col("dt") == F.lit(dt.date(2024, 3, 1))).count()


def test_training_table_from_csv_handoffs_equals_direct_run(spark, scratch_dir):
    root = _root()
    paths = {n: os.path.join(scratch_dir, n) for n in ("s", "c", "p", "q")}
    training.write_training_samples(spark, root, paths["s"])
    training.write_user_client_features(spark, root, paths["c"])
    training.write_user_profile_features(spark, root, paths["p"])
    search_log.write_query_action_features(spark, root, paths["q"])
    got = training.samples_with_features_from_handoffs(spark, paths["s"], paths["c"], paths["p"], paths["q"])
    want = training.samples_with_features(spark, root)
    assert got.dtypes == want.dtypes
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)


def test_artist_feed_json_round_trip(spark, scratch_dir):
    from songsift.plans import catalog as catalog_plans
    from songsift.sources.tables import read_artist_feed, read_artist_feed_json
    path = os.path.join(scratch_dir, "feed")
    read_artist_feed(spark, _root()).write.json(path)
    from_json = catalog_plans.artist_aliases(read_artist_feed_json(spark, path))
    from_parquet = catalog_plans.artist_aliases(read_artist_feed(spark, _root()))
    assert sorted(rows_of(from_json), key=str) == sorted(rows_of(from_parquet), key=str)


def test_reports_from_clean_log_equal_raw(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    report = search_log.run_action_log_ingest(spark, _root(), out)
    assert report.where(F.col("extra_copies") > 0).count() > 0
    got = search_log.daily_query_volume_from_clean(spark, out)
    want = search_log.daily_query_volume(spark, _root())
    assert sorted(rows_of(got.select(*want.columns)), key=str) == sorted(rows_of(want), key=str)
    again = search_log.run_action_log_ingest(spark, _root(), out, days=["2024-03-01"])
    assert again.count() == 1
    assert spark.read.parquet(out).count() == search_log.action_log_ingest(spark, _root()).count()


def test_json_and_cohort_writers_hold_their_jobs_rows(spark, scratch_dir):
    root = _root()
    for write, job, files in ((catalog.write_recent_albums, catalog.recent_albums, 1),
                              (catalog.write_artist_aliases, catalog.artist_aliases, 1),
                              (catalog.write_song_durations, catalog.song_durations, 32)):
        out = os.path.join(scratch_dir, job.__name__)
        write(spark, root, out)
        expected = job(spark, root)
        assert sorted(map(str, spark.read.schema(expected.schema).json(out).collect())) == sorted(map(str, expected.collect()))
        assert len([f for f in os.listdir(out) if f.endswith(".json")]) <= files
    for write, job in ((training.write_cohort_user_genders, training.cohort_user_genders),
                       (training.write_cohort_user_tags, training.cohort_user_tags),
                       (training.write_cohort_query_actions, training.cohort_query_actions)):
        out = os.path.join(scratch_dir, job.__name__)
        write(spark, root, out)
        expected = job(spark, root)
        back = scan_csv(spark, out).select([F.col(f"`{f.name}`").cast(f.dataType) for f in expected.schema])
        assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))


def test_malformed_line_run_counts_what_it_writes(spark, scratch_dir):
    counts = training.run_malformed_line_report(spark, _root(), os.path.join(scratch_dir, "bad"))
    assert sum(r[-1] for r in counts) == training.malformed_line_report(spark, _root()).count() > 0
