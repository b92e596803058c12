"""Late records: which published features they change, and only those are replaced."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row

from songsift.jobs import corrections, search_log
from songsift.schemas import ACTION_LOG_SCHEMA, METRICS


def _record(day: int, q: str, item: int, total: float, arrival: int):
    counters = Row(**{m: (total if m == "total" else 0.0) for m in METRICS})
    return dt.date(2024, 1, day), item, q, counters, dt.datetime(2024, 1, arrival, 6)


def test_only_changed_dates_are_replaced(spark, scratch_dir):
    """Made-up log: one record of the 2nd arrives on the 4th, one of the 1st on the 2nd."""
    root, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "features")
    rows = [_record(d, "a", 1, 2.0, d) for d in (1, 2, 3, 4, 5)] + [_record(2, "a", 2, 8.0, 4), _record(1, "b", 3, 1.0, 2)]
    spark.createDataFrame(rows, ACTION_LOG_SCHEMA).write.parquet(f"{root}/action_log.parquet")
    window = {"first_end": "2024-01-02", "last_end": "2024-01-05", "days": 2}
    got = {(r.end_date.day, r.queryid, r.id_before, r.total_before, r.id_after, r.total_after)
           for r in corrections.late_feature_correction(spark, root, **window).collect()}
    assert got == {(2, 97, 1, 2.0, 2, 8.0), (3, 97, 1, 2.0, 2, 8.0)}

    search_log.query_feature_table(spark, root, table, **window).count()
    untouched = {f: os.path.getmtime(os.path.join(table, f)) for f in ("end_date=2024-01-04", "end_date=2024-01-05")}
    assert corrections.run_late_feature_correction(spark, root, table, **window) == ["2024-01-02", "2024-01-03"]
    assert untouched == {f: os.path.getmtime(os.path.join(table, f)) for f in untouched}
    fixed = spark.read.parquet(table).where("queryid = 97").collect()
    assert {(r.end_date.day, r.id) for r in fixed} == {(2, 2), (3, 2), (4, 1), (5, 1)}
