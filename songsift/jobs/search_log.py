"""Jobs over the search-action log (table ``action_log``).

Query features, per-query reports and the clean day-partitioned log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.jobs.sqltext import duckdb_query_id, quoted_metrics
from songsift.plans import demand, log_reports, query_features
from songsift.schemas import METRICS
from songsift.sources import days as day_scan
from songsift.sources.sinks import FileSystem, is_complete, publish, write_parquet, write_sorted_csv
from songsift.sources.tables import read_action_log

DEFAULT_END_DATE = "2024-03-31"
DEFAULT_DAYS = 7


def _window(spark: SparkSession, root: str, end_date, days: int, skip_missing: bool) -> DataFrame:
    return query_features.window_logs(read_action_log(spark, root), end_date, days, skip_missing)


def query_action_features(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                          days: int = DEFAULT_DAYS, skip_missing: bool = False,
                          ordered: bool = True) -> DataFrame:
    """Best item and mean action counters per query id over the last ``days`` log days."""
    return query_features.query_action_features(
        _window(spark, root, end_date, days, skip_missing), ordered=ordered)


def write_query_action_features(spark: SparkSession, root: str, output: str,
                                end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                                skip_missing: bool = False) -> None:
    """Replace ``output`` with the query features as sorted CSV files with header."""
    write_sorted_csv(query_action_features(spark, root, end_date, days, skip_missing), output)


def query_item_means(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                     days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Row count and mean counters per (raw text, item) over the window."""
    return query_features.query_item_means(_window(spark, root, end_date, days, skip_missing))


def top_item_per_query(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                       days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Best item per raw text by mean total, before any hashing."""
    return query_features.top_item_per_query(
        query_item_means(spark, root, end_date, days, skip_missing))


def query_top_items(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                    days: int = DEFAULT_DAYS, k: int = 10, skip_missing: bool = False) -> DataFrame:
    """The ``k`` best items per query id by mean total."""
    return query_features.query_top_items(
        query_item_means(spark, root, end_date, days, skip_missing), k)


def query_feature_drift(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                        days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Week-over-week change of each query id's mean total."""
    end = _dt.date.fromisoformat(str(end_date))
    prev_end = end - _dt.timedelta(days=int(days))
    now = query_action_features(spark, root, end, days, skip_missing, ordered=False)
    prev = query_action_features(spark, root, prev_end, days, skip_missing, ordered=False)
    return query_features.query_feature_drift(now, prev)


def trailing_day_scan(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                      days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Log rows of the ``days`` days ending at ``end_date``, unchanged."""
    return day_scan.scan_trailing_days(read_action_log(spark, root), end_date, days, skip_missing)


def leading_day_scan(spark: SparkSession, root: str, start_date: str = "2024-02-28",
                     days: int = 3, skip_missing: bool = False) -> DataFrame:
    """Log rows of the ``days`` days starting at ``start_date``, unchanged."""
    return day_scan.scan_leading_days(read_action_log(spark, root), start_date, days, skip_missing)


def daily_query_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records, texts and counter sums per (day, query id)."""
    return log_reports.daily_query_volume(read_action_log(spark, root))


def query_demand_shifts(spark: SparkSession, root: str, penalty: float = 3.0) -> DataFrame:
    """Days on which the daily volume of a query moved to a new level."""
    logs = read_action_log(spark, root)
    first, last = logs.agg(F.min("dt"), F.max("dt")).first()
    return demand.demand_shifts(log_reports.daily_query_volume(logs), first or _dt.date(1970, 1, 1), last or _dt.date(1970, 1, 1), penalty)


def daily_query_volume_from_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Daily query volume from the clean log written by :func:`run_action_log_ingest`."""
    return log_reports.daily_query_volume_from_clean(spark.read.parquet(clean_path))


def trending_queries(spark: SparkSession, root: str, day: str = DEFAULT_END_DATE,
                     k: int = 100, min_rows: int = 5) -> DataFrame:
    """Top query ids of ``day`` by growth over the previous week's mean volume."""
    d = _dt.date.fromisoformat(str(day))
    logs = read_action_log(spark, root).where(
        F.col("dt").between(F.lit(d - _dt.timedelta(days=7)), F.lit(d)))
    return log_reports.trending_queries(log_reports.daily_query_volume(logs), d, k, min_rows)


def query_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last log day and active days per query id."""
    return log_reports.query_first_last_seen(read_action_log(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late records and the largest lag per log day."""
    return log_reports.late_arrival_report(read_action_log(spark, root))


def log_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once per log day."""
    return log_reports.log_repeat_report(read_action_log(spark, root))


def query_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw text variants behind each query id."""
    return log_reports.query_text_variants(read_action_log(spark, root))


def query_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The query id of every distinct raw text of the log."""
    return log_reports.query_id_assignment(read_action_log(spark, root))


def query_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased texts that share a query id."""
    return log_reports.query_id_collisions(read_action_log(spark, root))


def action_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean log: distinct records, flat counters, query id and late flag."""
    return log_reports.clean_action_log(read_action_log(spark, root))


def by_day(df: DataFrame, day: str = "dt") -> DataFrame:
    """Gather the rows of each ``day`` for a table partitioned by it.

    Adaptive execution splits a large day over as many tasks as its size needs and leaves a small one in
    one file (target size: ``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    return df.hint("rebalance", day)


def run_action_log_ingest(spark: SparkSession, root: str, output: str,
                          days: list[str] | None = None) -> DataFrame:
    """Write the clean log partitioned by ``dt`` and return the repeat report.

    With ``days`` only those log days are rebuilt; other day partitions of the
    table stay as they are (dynamic partition overwrite).
    """
    logs = read_action_log(spark, root)
    if days:
        logs = logs.where(F.col("dt").isin(*[_dt.date.fromisoformat(d) for d in days]))
    write_parquet(by_day(log_reports.clean_action_log(logs)), output, partition_by=["dt"],
                  dynamic_partitions=True)
    return log_reports.log_repeat_report(logs)


def log_range(spark: SparkSession, root: str, first: _dt.date, last: _dt.date, days: int,
               skip_missing: bool) -> DataFrame:
    """The log days of all windows that end from ``first`` to ``last``."""
    return day_scan.scan_trailing_days(read_action_log(spark, root), last, (last - first).days + days, skip_missing)


def query_features_backfill(spark: SparkSession, root: str, first_end: str = "2024-01-07",
                            last_end: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                            skip_missing: bool = False) -> DataFrame:
    """Query features for every end date of a range, with an ``end_date`` column.

    Each date's window is independent.  The log is read once and reduced to
    per-day sums per (q, id).  These are gathered by query id and only then fanned
    out to the end dates whose window holds their day (``days`` copies at most), so
    the whole range costs one pass over the log, and no copy is shuffled.
    Fails on a day without rows unless ``skip_missing``.
    """
    first = _dt.date.fromisoformat(str(first_end))
    last = _dt.date.fromisoformat(str(last_end))
    if last < first:
        raise ValueError("last_end is before first_end")
    if int(days) < 1:
        raise ValueError("days must be >= 1")
    logs = log_range(spark, root, first, last, int(days), skip_missing)
    return backfill_features(logs, first, last, int(days))


def backfill_features(logs: DataFrame, first: _dt.date, last: _dt.date, days: int) -> DataFrame:
    """Query features per end date from ``first`` to ``last`` over ``days``-day windows."""
    daily = query_features.gathered_by_query(query_features.daily_counter_sums(logs))
    ends = F.sequence(F.greatest(F.col("dt"), F.lit(first)),
                      F.least(F.date_add(F.col("dt"), days - 1), F.lit(last)))
    fanned = daily.select(F.explode(ends).alias("end_date"), "queryid", "q", "id", "n", *METRICS)
    return query_features.query_action_features_from_sums(fanned, keys=("end_date",))


def run_query_features_backfill(spark: SparkSession, root: str, output: str,
                                first_end: str = "2024-01-07", last_end: str = DEFAULT_END_DATE,
                                days: int = DEFAULT_DAYS, skip_missing: bool = False) -> list[str]:
    """Write one ``end_date=...`` partition per date, each published atomically.

    The log of the whole range is read once and reduced to daily sums per
    (day, text, item), stored below the shared checkpoint folder; each date's
    features are then computed from the sums of its own window.  Dates already
    complete are skipped, so a stopped backfill resumes at the first
    incomplete date and a rerun leaves identical data.  Returns the dates
    written by this run.
    """
    from songsift.session import scratch_path
    first = _dt.date.fromisoformat(str(first_end))
    last = _dt.date.fromisoformat(str(last_end))
    n = int(days)
    out = output.rstrip("/")
    pending = []
    d = first
    while d <= last:
        if not is_complete(spark, f"{out}/end_date={d.isoformat()}"):
            pending.append(d)
        d += _dt.timedelta(days=1)
    if not pending:
        return []
    logs = log_range(spark, root, pending[0], pending[-1], n, skip_missing)
    sums_path = scratch_path(spark, "backfill-daily-sums")
    by_day(query_features.daily_counter_sums(logs)).write.partitionBy("dt").parquet(sums_path)
    sums = spark.read.parquet(sums_path)
    written = []
    for d in pending:
        window = sums.where(F.col("dt").between(F.lit(d - _dt.timedelta(days=n - 1)), F.lit(d)))
        features = query_features.query_action_features_from_sums(window.drop("dt"))
        if publish(spark, lambda path, f=features: write_parquet(f, path), f"{out}/end_date={d.isoformat()}"):
            written.append(d.isoformat())
    FileSystem(spark, sums_path).delete_own(sums_path)
    return written


def query_feature_table(spark: SparkSession, root: str, output: str | None = None,
                        first_end: str = "2024-01-07", last_end: str = DEFAULT_END_DATE,
                        days: int = DEFAULT_DAYS) -> DataFrame:
    """Publish the query features of a range of end dates in the table at ``output``.

    The table has one folder ``end_date=yyyy-MM-dd`` per date.  The dates of the
    range are replaced, each by one rename, and all others stay, so a range may be
    published again or in overlapping pieces.  Returns the range as read back;
    without ``output`` the table is a new one below the shared checkpoint folder.
    """
    from songsift.session import scratch_path
    table = output or scratch_path(spark, "query-feature-table")
    features = query_features_backfill(spark, root, first_end, last_end, days)
    write_parquet(by_day(features, "end_date"), table, partition_by=["end_date"],
                  dynamic_partitions=True)
    return spark.read.parquet(table).where(F.col("end_date").between(
        F.lit(first_end).cast("date"), F.lit(last_end).cast("date"))).select(*features.columns)


# ---------------------------------------------------------------- DuckDB statements

_M = quoted_metrics()

def query_action_features_sql(lo: str, hi: str, ordered: bool = True) -> str:
    """DuckDB statement of the query features over log days ``lo`` to ``hi``."""
    order = "ORDER BY total DESC, q ASC NULLS LAST" if ordered else ""
    return f"""
WITH w AS (
  SELECT q, id, {quoted_metrics('anttypes.', 'coalesce({c}, 0)::DOUBLE AS "{m}"')}
  FROM action_log WHERE dt BETWEEN DATE '{lo}' AND DATE '{hi}'),
m AS (SELECT q, id, {quoted_metrics('', 'avg({c}) AS "{m}"')} FROM w GROUP BY q, id),
b AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY total DESC, id ASC NULLS LAST) AS rn FROM m),
k AS (SELECT id, q, {_M}, {duckdb_query_id('q')} AS queryid FROM b WHERE rn = 1),
u AS (SELECT *, row_number() OVER (PARTITION BY queryid ORDER BY total DESC, q ASC NULLS LAST) AS rn2 FROM k)
SELECT id, q, {_M}, queryid, 1 AS rank, 1 AS rank_by_queryid
FROM u WHERE rn2 = 1 {order}
"""


QUERY_ACTION_FEATURES_SQL = query_action_features_sql("2024-03-25", "2024-03-31")

QUERY_ITEM_MEANS_SQL = f"""
SELECT q, id, count(*) AS n, {quoted_metrics('anttypes.', 'avg(coalesce({c}, 0)::DOUBLE) AS "{m}"')}
FROM action_log WHERE dt BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY q, id
"""

TOP_ITEM_PER_QUERY_SQL = f"""
WITH m AS ({QUERY_ITEM_MEANS_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY total DESC, id ASC NULLS LAST) AS rn FROM m)
SELECT q, id, {_M} FROM b WHERE rn = 1
"""

DAILY_QUERY_VOLUME_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM action_log WHERE q IS NOT NULL)
SELECT dt, {duckdb_query_id('q')} AS queryid, count(*) AS rows, count(DISTINCT q) AS texts,
       sum(coalesce(anttypes.total, 0)) AS total_sum, sum(coalesce(anttypes.click, 0)) AS click_sum
FROM d GROUP BY ALL
"""

QUERY_FIRST_LAST_SEEN_SQL = f"""
SELECT {duckdb_query_id('q')} AS queryid, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT dt) AS active_days
FROM action_log WHERE q IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE arrived_at >= CAST(dt + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
       max(floor((epoch_us(arrived_at) - epoch_us(CAST(dt AS TIMESTAMP))) / 86400000000))::BIGINT
         AS max_lag_days
FROM action_log GROUP BY dt
"""

LOG_REPEAT_REPORT_SQL = """
WITH c AS (SELECT dt, count(*) AS n FROM action_log GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT dt, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated, sum(n - 1)::BIGINT AS extra_copies
FROM c GROUP BY dt
""".replace("GROUP BY ALL_COLUMNS_PLACEHOLDER", "GROUP BY dt, id, q, anttypes, arrived_at")

QUERY_TEXT_VARIANTS_SQL = f"""
WITH t AS (SELECT q, count(*) AS rows FROM action_log WHERE q IS NOT NULL GROUP BY q),
k AS (SELECT q, {duckdb_query_id('q')} AS queryid, rows FROM t)
SELECT q, queryid, rows, count(*) OVER (PARTITION BY queryid) AS variants FROM k
"""

QUERY_ID_ASSIGNMENT_SQL = f"""
SELECT q, {duckdb_query_id('q')} AS queryid
FROM (SELECT DISTINCT q FROM action_log WHERE q IS NOT NULL)
"""

QUERY_ID_COLLISIONS_SQL = f"""
WITH l AS (SELECT DISTINCT lower(q) AS q_lower FROM action_log WHERE q IS NOT NULL),
k AS (SELECT {duckdb_query_id('q_lower')} AS queryid, q_lower FROM l),
c AS (SELECT *, count(*) OVER (PARTITION BY queryid) AS n_texts FROM k)
SELECT queryid, q_lower, n_texts FROM c WHERE n_texts > 1
"""

TRAILING_DAY_SCAN_SQL = """
SELECT * FROM action_log WHERE dt BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
"""

LEADING_DAY_SCAN_SQL = """
SELECT * FROM action_log WHERE dt BETWEEN DATE '2024-02-28' AND DATE '2024-03-01'
"""

ACTION_LOG_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM action_log)
SELECT dt, id, q, {quoted_metrics('anttypes.', '{c} AS "{m}"')}, arrived_at,
       {duckdb_query_id('q')} AS queryid,
       arrived_at >= CAST(dt + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS late
FROM d
"""

QUERY_TOP_ITEMS_SQL = f"""
WITH m AS ({QUERY_ITEM_MEANS_SQL}),
k AS (SELECT q, id, total, {duckdb_query_id('q')} AS queryid FROM m
      WHERE q IS NOT NULL AND id IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY queryid, id ORDER BY total DESC, q) AS rn FROM k),
r AS (SELECT queryid, id, total,
             row_number() OVER (PARTITION BY queryid ORDER BY total DESC, id) AS rank
      FROM p WHERE rn = 1)
SELECT queryid, id, total, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

QUERY_FEATURE_DRIFT_SQL = f"""
WITH a AS ({query_action_features_sql('2024-03-25', '2024-03-31', False)}),
b AS ({query_action_features_sql('2024-03-18', '2024-03-24', False)})
SELECT coalesce(a.queryid, b.queryid) AS queryid, a.total AS total_now, b.total AS total_prev,
       a.total - b.total AS change
FROM a FULL OUTER JOIN b ON a.queryid IS NOT DISTINCT FROM b.queryid
"""

TRENDING_QUERIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM action_log
           WHERE q IS NOT NULL AND dt BETWEEN DATE '2024-03-24' AND DATE '2024-03-31'),
v AS (SELECT dt, {duckdb_query_id('q')} AS queryid, count(*) AS rows FROM d GROUP BY ALL),
p AS (SELECT queryid,
             CAST(sum(CASE WHEN dt = DATE '2024-03-31' THEN rows ELSE 0 END) AS BIGINT) AS today,
             sum(CASE WHEN dt < DATE '2024-03-31' THEN rows ELSE 0 END) / 7.0 AS base
      FROM v GROUP BY queryid),
s AS (SELECT queryid, today, base, (today + 1) / (base + 1) AS score FROM p WHERE today >= 5)
SELECT queryid, today, base, score,
       CAST(row_number() OVER (ORDER BY score DESC, queryid) AS INTEGER) AS rank
FROM s ORDER BY score DESC, queryid LIMIT 100
"""

QUERY_FEATURES_BACKFILL_SQL = f"""
WITH e AS (SELECT CAST(d AS DATE) AS end_date
           FROM generate_series(DATE '2024-01-07', DATE '2024-03-31', INTERVAL 1 DAY) AS t(d)),
w AS (SELECT e.end_date, l.q, l.id,
             {quoted_metrics('l.anttypes.', 'coalesce({c}, 0)::DOUBLE AS "{m}"')}
      FROM e JOIN action_log l ON l.dt BETWEEN e.end_date - 6 AND e.end_date),
m AS (SELECT end_date, q, id, {quoted_metrics('', 'avg({c}) AS "{m}"')} FROM w GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY end_date, q
                                  ORDER BY total DESC, id ASC NULLS LAST) AS rn FROM m),
k AS (SELECT end_date, id, q, {_M}, {duckdb_query_id('q')} AS queryid FROM b WHERE rn = 1),
u AS (SELECT *, row_number() OVER (PARTITION BY end_date, queryid
                                  ORDER BY total DESC, q ASC NULLS LAST) AS rn2 FROM k)
SELECT end_date, id, q, {_M}, queryid, 1 AS rank, 1 AS rank_by_queryid FROM u WHERE rn2 = 1
"""
