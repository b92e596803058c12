"""Correction of published query features by log records that arrived late."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.jobs.search_log import DEFAULT_DAYS, DEFAULT_END_DATE, backfill_features, by_day, log_range
from songsift.jobs.sqltext import duckdb_query_id, quoted_metrics
from songsift.plans.corrections import late_feature_changes
from songsift.schemas import METRICS
from songsift.sources.sinks import write_parquet


def late_feature_correction(spark: SparkSession, root: str, first_end: str = "2024-01-07",
                            last_end: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Query features per end date that changed after the night they were first computed."""
    first, last = _dt.date.fromisoformat(str(first_end)), _dt.date.fromisoformat(str(last_end))
    return late_feature_changes(log_range(spark, root, first, last, int(days), False), first, last, int(days))


def run_late_feature_correction(spark: SparkSession, root: str, table: str, first_end: str = "2024-01-07",
                                last_end: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> list[str]:
    """Replace the affected end dates of the published feature table at ``table``.

    ``table`` has one folder ``end_date=yyyy-MM-dd`` per date, as
    :func:`songsift.jobs.search_log.query_feature_table` writes it.  End dates
    without a change stay untouched.  Returns the dates that were replaced.
    """
    changes = late_feature_correction(spark, root, first_end, last_end, days)
    dates = sorted(r[0] for r in changes.select("end_date").distinct().collect())
    if dates:
        logs = log_range(spark, root, dates[0], dates[-1], int(days), False)
        features = backfill_features(logs, dates[0], dates[-1], int(days)).where(F.col("end_date").isin(dates))
        write_parquet(by_day(features, "end_date"), table, partition_by=["end_date"],
                      dynamic_partitions=True)
    return [d.isoformat() for d in dates]


LATE_FEATURE_CORRECTION_SQL = f"""
WITH e AS (SELECT CAST(d AS DATE) AS end_date
           FROM generate_series(DATE '2024-01-07', DATE '2024-03-31', INTERVAL 1 DAY) AS t(d)),
w AS (SELECT v.late, e.end_date, l.q, l.id, {quoted_metrics('l.anttypes.', 'coalesce({c}, 0)::DOUBLE AS "{m}"')}
      FROM e JOIN action_log l ON l.dt BETWEEN e.end_date - 6 AND e.end_date, (VALUES (false), (true)) AS v(late)
      WHERE v.late OR l.arrived_at < CAST(e.end_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'),
m AS (SELECT late, end_date, q, id, {quoted_metrics('', 'avg({c}) AS "{m}"')} FROM w GROUP BY ALL),
t AS (SELECT *, {duckdb_query_id('q')} AS queryid FROM m
      QUALIFY row_number() OVER (PARTITION BY late, end_date, q ORDER BY total DESC, id NULLS LAST) = 1),
f AS (SELECT * FROM t
      QUALIFY row_number() OVER (PARTITION BY late, end_date, queryid ORDER BY total DESC, q NULLS LAST) = 1)
SELECT a.end_date, a.queryid, b.id AS id_before, b.total AS total_before, a.id AS id_after, a.total AS total_after
FROM (FROM f WHERE late) a LEFT JOIN (FROM f WHERE NOT late) b
  ON a.end_date = b.end_date AND a.queryid IS NOT DISTINCT FROM b.queryid
WHERE b.end_date IS NULL OR a.id IS DISTINCT FROM b.id OR a.q IS DISTINCT FROM b.q
  OR {' OR '.join(f'abs(a."{m}" - b."{m}") > 1e-9 * greatest(abs(a."{m}"), abs(b."{m}"))' for m in METRICS)}
"""
