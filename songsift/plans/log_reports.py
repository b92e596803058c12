"""Reports and clean tables over the whole search log.

Exact de-duplication of log records needs one shuffle of all columns; every
other step aggregates before it shuffles, and query ids are hashed after the
data has been reduced to distinct texts (or text-day pairs).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id
from songsift.schemas import METRICS

MICROS_PER_DAY = 86_400_000_000


def day_start_micros(dt_col: str = "dt") -> Column:
    """Start of the UTC day ``dt`` in epoch microseconds (independent of the session zone)."""
    return F.unix_date(F.col(dt_col)).cast("bigint") * F.lit(MICROS_PER_DAY)


def is_late(dt_col: str = "dt", ts_col: str = "arrived_at") -> Column:
    """The record arrived on or after the start of the UTC day after its log day."""
    return F.unix_micros(F.col(ts_col)) >= day_start_micros(dt_col) + F.lit(MICROS_PER_DAY)


def copies_gathered(logs: DataFrame) -> DataFrame:
    """Log records with all copies of one record in the same partition.

    Nearly all records differ, so combining copies before the shuffle would hold a whole
    input split in memory and save little.  After it a task holds one shuffle partition.
    Counters are left out of the key: copies agree in them anyway.
    """
    return logs.repartition(*[c for c in logs.columns if c != "anttypes"])


def distinct_records(logs: DataFrame) -> DataFrame:
    """Log records that are equal in every column, once each."""
    return copies_gathered(logs).distinct()


def daily_query_volume(logs: DataFrame) -> DataFrame:
    """Per (dt, queryid): distinct records, distinct raw texts and counter sums.

    Records equal in every column count once; null texts are left out.
    """
    distinct = distinct_records(logs.where(F.col("q").isNotNull()))
    flat = distinct.select("dt", "q", F.col("anttypes.total").alias("total"),
                           F.col("anttypes.click").alias("click"))
    return daily_query_volume_from_clean(flat)


def daily_query_volume_from_clean(clean: DataFrame) -> DataFrame:
    """:func:`daily_query_volume` over the clean log (already de-duplicated, flat
    counters), which saves the shuffle over all columns."""
    per_text = clean.where(F.col("q").isNotNull()).groupBy("dt", "q").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_sum"),
        F.sum(F.coalesce(F.col("click"), F.lit(0.0))).alias("click_sum"),
    )
    keyed = per_text.withColumn("queryid", query_id("q"))
    return keyed.groupBy("dt", "queryid").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts"),
        F.sum("total_sum").alias("total_sum"), F.sum("click_sum").alias("click_sum"),
    )


def trending_queries(volume: DataFrame, day: _dt.date, k: int = 100,
                     min_rows: int = 5) -> DataFrame:
    """Top ``k`` query ids of ``day`` by (today + 1) / (base + 1), where base is
    the mean daily volume of the 7 days before (absent days count 0)."""
    prev_lo = day - _dt.timedelta(days=7)
    prev_hi = day - _dt.timedelta(days=1)
    v = volume.where(F.col("dt").between(F.lit(prev_lo), F.lit(day)))
    per_id = v.groupBy("queryid").agg(
        F.sum(F.when(F.col("dt") == F.lit(day), F.col("rows")).otherwise(0)).alias("today"),
        (F.sum(F.when(F.col("dt").between(F.lit(prev_lo), F.lit(prev_hi)), F.col("rows"))
               .otherwise(0)) / F.lit(7.0)).alias("base"),
    ).where(F.col("today") >= F.lit(min_rows))
    scored = per_id.withColumn(
        "score", (F.col("today") + F.lit(1.0)) / (F.col("base") + F.lit(1.0)))
    order = [F.col("score").desc(), F.col("queryid").asc()]
    top = scored.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "queryid", F.col("today").cast("bigint").alias("today"), "base", "score", "rank")


def query_first_last_seen(logs: DataFrame) -> DataFrame:
    """First and last log day and number of active days per query id."""
    pairs = logs.where(F.col("q").isNotNull()).select("q", "dt").distinct()
    keyed = pairs.select(query_id("q").alias("queryid"), "dt")
    return keyed.groupBy("queryid").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("active_days"),
    )


def late_arrival_report(logs: DataFrame) -> DataFrame:
    """Per log day: rows, rows that arrived after the day ended, and the largest
    lag in whole days from the start of the day."""
    lag = F.floor((F.unix_micros("arrived_at") - day_start_micros()) / F.lit(MICROS_PER_DAY))
    return logs.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_late(), F.lit(1))).alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
    )


def log_repeat_report(logs: DataFrame) -> DataFrame:
    """Per log day: rows, distinct rows, rows delivered more than once and extra copies."""
    copies = copies_gathered(logs).groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("dt").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_copies") > 1, F.lit(1))).alias("repeated"),
        F.sum(F.col("_copies") - 1).alias("extra_copies"),
    )


def query_text_variants(logs: DataFrame) -> DataFrame:
    """Per distinct raw text: its query id, how often it was logged, and how many
    distinct raw texts share its id."""
    per_text = logs.where(F.col("q").isNotNull()).groupBy("q").agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = per_text.withColumn("queryid", query_id("q"))
    return keyed.withColumn(
        "variants", F.count(F.lit(1)).over(Window.partitionBy("queryid"))
    ).select("q", "queryid", "rows", "variants")


def query_id_assignment(logs: DataFrame) -> DataFrame:
    """Every distinct non-null raw text with its query id."""
    texts = logs.where(F.col("q").isNotNull()).select("q").distinct()
    return texts.select("q", query_id("q").alias("queryid"))


def query_id_collisions(logs: DataFrame) -> DataFrame:
    """Distinct lower-cased texts whose query id is shared with another one."""
    lowered = logs.where(F.col("q").isNotNull()).select(F.lower("q").alias("q_lower")).distinct()
    keyed = lowered.withColumn("queryid", query_id("q_lower"))
    counted = keyed.withColumn("n_texts", F.count(F.lit(1)).over(Window.partitionBy("queryid")))
    return counted.where(F.col("n_texts") > 1).select("queryid", "q_lower", "n_texts")


def clean_log_columns(logs: DataFrame) -> DataFrame:
    """Flat counters (nulls kept), the query id and the late flag of log records."""
    return logs.select(
        "dt", "id", "q", *[F.col("anttypes")[m].alias(m) for m in METRICS], "arrived_at",
        query_id("q").alias("queryid"), is_late().alias("late"),
    )


def clean_action_log(logs: DataFrame) -> DataFrame:
    """The log with repeated deliveries removed (one shuffle over all columns),
    counters flattened, the query id attached and a flag for records that
    arrived after their day."""
    return clean_log_columns(distinct_records(logs))
