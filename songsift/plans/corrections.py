"""What late log records change in query features that were already published."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songsift.plans.query_features import flatten_counters, gathered_by_query, query_action_features_from_sums
from songsift.schemas import METRICS

MICROS_PER_DAY = 86_400_000_000
TOLERANCE = 1e-9


def _differ(a: Column, b: Column) -> Column:
    """True when two counters differ by more than rounding; null equals null."""
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(
        F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)))


def late_feature_changes(logs: DataFrame, first: _dt.date, last: _dt.date, days: int) -> DataFrame:
    """Query features that differ once the records that arrived after an end date count too.

    The log is read once and reduced to sums per (log day, day of arrival, text,
    item).  These are gathered by query id and then fan out to the end dates whose window
    holds them, so no copy is shuffled.  Features are computed only for the query ids that late records touch on an end date.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / MICROS_PER_DAY).cast("int"))
    never_timely = F.date_add("dt", days)
    known_on = F.coalesce(F.least(F.greatest(arrived, F.col("dt")), never_timely), never_timely)
    flat = flatten_counters(logs.withColumn("_known_on", known_on), keep=["_known_on"])
    sums = flat.groupBy("dt", "_known_on", "q", "id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in METRICS])
    ends = F.sequence(F.greatest(F.col("dt"), F.lit(first)), F.least(F.date_add("dt", days - 1), F.lit(last)))
    fanned = gathered_by_query(sums).withColumn("end_date", F.explode(ends)).withColumn(
        "_timely", F.col("_known_on") <= F.col("end_date"))
    touched = F.max(~F.col("_timely")).over(Window.partitionBy("end_date", "queryid"))
    rows = fanned.withColumn("_touched", touched).where("_touched")

    # timely records count in both versions, late ones only in the second
    versions = F.when(F.col("_timely"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    features = query_action_features_from_sums(rows.withColumn("_late", F.explode(versions)), keys=("end_date", "_late"))
    row = F.struct("id", "q", *METRICS)
    both = features.groupBy("end_date", "queryid").agg(
        F.max(F.when(~F.col("_late"), row)).alias("b"), F.max(F.when(F.col("_late"), row)).alias("a"))
    changed = F.col("b").isNull()
    for c in ("id", "q"):
        changed = changed | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    for m in METRICS:
        changed = changed | _differ(F.col(f"a.{m}"), F.col(f"b.{m}"))
    return both.where(changed).select(
        "end_date", "queryid", F.col("b.id").alias("id_before"), F.col("b.total").alias("total_before"),
        F.col("a.id").alias("id_after"), F.col("a.total").alias("total_after"))
