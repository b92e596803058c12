"""Day folders below a path that holds another date, and reruns of publishing jobs."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, rows_of
from songsift.jobs import refresh, search_log
from songsift.sources.days import MissingDaysError, scan_trailing_day_directories


def test_day_comes_from_the_layout(spark, scratch_dir):
    root = os.path.join(scratch_dir, "export-2023-01-01", "log")
    spark.range(2).write.json(f"{root}/2024-02-29")
    days = scan_trailing_day_directories(spark, root, "2024-02-29", 1).select("dt").distinct().collect()
    assert [d.dt.isoformat() for d in days] == ["2024-02-29"]


def test_backfill_fails_on_a_missing_day(spark, scratch_dir):
    logs = spark.read.parquet(f"{data_root()}/sf0.001/action_log.parquet")
    logs.where("dt != '2024-03-29'").write.parquet(f"{scratch_dir}/action_log.parquet")
    with pytest.raises(MissingDaysError):
        search_log.query_features_backfill(spark, scratch_dir, "2024-03-30", "2024-03-31", 3)
    assert search_log.query_features_backfill(spark, scratch_dir, "2024-03-30", "2024-03-31", 3, skip_missing=True).count()


def test_reruns_replace_the_output(spark, scratch_dir):
    root, out = f"{data_root()}/sf0.001", f"{scratch_dir}/out"
    for day in ("2024-03-10", "2024-03-31"):
        refresh.run_training_table_from_raw(spark, root, f"{out}/table", day, 3)
        got = rows_of(spark.read.parquet(f"{out}/table/training"))
        assert sorted(got, key=str) == sorted(rows_of(refresh.training_table_from_raw(spark, root, day, 3)), key=str)


def test_nightly_run_follows_its_parameters(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    counts = [refresh.run_nightly_feature_refresh(spark, root, scratch_dir, "2024-03-31", days) for days in (7, 2, 2)]
    assert counts[0]["rows"]["query_action_features"] > counts[1]["rows"]["query_action_features"]
    assert counts[1] == counts[2]
    shown = [f for f in os.listdir(scratch_dir) if not f.startswith("_")]
    assert shown == ["end_date=2024-03-31"]
