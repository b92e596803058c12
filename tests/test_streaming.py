"""Streaming jobs on small hand-built folders: restarts, repeated deliveries,
late records and idempotent merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row
from songsift.schemas import ACTION_LOG_SCHEMA, ARTIST_FEED_SCHEMA, METRICS
from songsift.streaming import ingest


def _rows(spec):
    """Made-up log records: (day, q, id, total, arrival day offset, arrival hour)."""
    out = []
    for day, q, item, total, late_days, hour in spec:
        d = dt.date.fromisoformat(day)
        arrived = dt.datetime(d.year, d.month, d.day, hour) + dt.timedelta(days=late_days)
        out.append((d, item, q, Row(**{m: (total if m == "total" else 1.0) for m in METRICS}), arrived))
    return out


SPEC_A = [("2024-03-01", "a", 1, 2.0, 0, 1), ("2024-03-01", "a", 1, 2.0, 0, 1),
          ("2024-03-01", "B", 2, 5.0, 0, 2), ("2024-03-02", "b", 3, 1.0, 0, 3)]
SPEC_B = [("2024-03-01", "a", 4, 9.0, 2, 5), ("2024-03-01", "c", 5, 1.0, 4, 6),
          ("2024-03-06", "a", 1, 1.0, 0, 1), ("2024-03-06", None, 1, 1.0, 0, 2)]


def _deliver(spark, source, name, spec):
    spark.createDataFrame(_rows(spec), ACTION_LOG_SCHEMA).coalesce(1).write.parquet(
        os.path.join(source, name))


def _feed_rows(spec):
    """Made-up artist feed records: (op, minute, ID, Name, Valid)."""
    return [(op, dt.datetime(2024, 1, 1, 0, m), Row(ID=i, Name=n, AliasKeyword=None, Valid=v))
            for op, m, i, n, v in spec]


def test_ingest_writes_few_files_per_day(spark, scratch_dir):
    counters = ", ".join(f"'{m}', 1D" for m in METRICS)
    batch = spark.range(400, numPartitions=40).selectExpr(
        "DATE'2024-03-01' AS dt", "id", "concat('song ', id) AS q", f"named_struct({counters}) AS anttypes",
        "TIMESTAMP'2024-03-01 10:00:00' AS arrived_at")
    out = os.path.join(scratch_dir, "clean-few-files")
    ingest.merge_new_records(batch.repartition(40), out, 0)
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert 0 < len(files) <= 8 and spark.read.parquet(out).count() == 400
