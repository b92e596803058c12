"""Tables partitioned by day: the number of files of a day follows its size."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from songsift.jobs.search_log import by_day
from songsift.sources import sinks


def test_large_days_are_split_and_small_ones_stay_whole(spark, scratch_dir):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(256 * 1024))
    try:
        rows = spark.range(0, 400_000, 1, 16).select(
            F.when(F.col("id") % 1000 == 0, F.lit("2024-03-02")).otherwise(F.lit("2024-03-01")).alias("dt"), "id",
            F.sha2(F.col("id").cast("string"), 256).alias("text"))
        by_day(rows).write.partitionBy("dt").parquet(f"{scratch_dir}/days")
    finally:
        spark.conf.set(key, before)
    files = {day: len(glob.glob(f"{scratch_dir}/days/dt={day}/*.parquet")) for day in ("2024-03-01", "2024-03-02")}
    assert files["2024-03-01"] >= 8 and files["2024-03-02"] == 1
    assert spark.read.parquet(f"{scratch_dir}/days").distinct().count() == 400_000


def test_an_output_that_cannot_be_moved_aside_is_not_replaced(spark, scratch_dir, monkeypatch):
    spark.range(1).write.parquet(f"{scratch_dir}/old")
    spark.range(2).write.parquet(f"{scratch_dir}/new")
    monkeypatch.setattr(sinks.FileSystem, "rename", lambda self, source, target: source != f"{scratch_dir}/old")
    with pytest.raises(OSError):
        sinks.replace_folder(spark, f"{scratch_dir}/new", f"{scratch_dir}/old")
    assert spark.read.parquet(f"{scratch_dir}/old").count() == 1
