"""Training tables for comparing and feeding models."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id_from_text
from songsift.jobs import training
from songsift.jobs.search_log import DEFAULT_DAYS, DEFAULT_END_DATE, query_action_features_sql, query_features_backfill
from songsift.jobs.sqltext import quoted_metrics
from songsift.plans.models import is_training_uid
from songsift.schemas import METRICS, TRAINING_COLUMNS
from songsift.session import scratch_path
from songsift.sources.sinks import write_parquet


def store_user_features(spark: SparkSession, root: str, path: str) -> str:
    """Write client and gender of all users once, in buckets by ``uid``; returns the name of the table.

    Joins on ``uid`` read the buckets as they are, so the table is never shuffled again.  Users
    with several lines keep every combination, as joining the lines one after the other would give.
    """
    name = f"user_features_{uuid.uuid4().hex}"
    features = training.user_client_features(spark, root).select("uid", "client").join(
        training.user_profile_features(spark, root).select("uid", "gender"), "uid", "full")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    features.repartition(buckets, "uid").write.bucketBy(buckets, "uid").sortBy("uid").option("path", path).saveAsTable(name)
    return name


def training_tables_by_end_date(spark: SparkSession, root: str, first_end: str = "2024-03-25", last_end: str = DEFAULT_END_DATE,
                                days: int = DEFAULT_DAYS, user_features: str | None = None) -> DataFrame:
    """The training table of every end date in a range, with the same user features for all of them.

    ``user_features`` names a table written by :func:`store_user_features`; by default it is written first.  The
    log of the whole range is read once.
    """
    table = user_features or store_user_features(spark, root, scratch_path(spark, "user-features"))
    ends = F.sequence(F.lit(_dt.date.fromisoformat(str(first_end))), F.lit(_dt.date.fromisoformat(str(last_end))))
    samples = (training.training_samples(spark, root).join(spark.table(table), "uid", "left")
               .select("uid", "queryid", "label", "client", "gender", query_id_from_text("queryid").alias("_qid"),
                       F.explode(ends).alias("end_date")))
    queries = (query_features_backfill(spark, root, first_end, last_end, days)
               .where(F.col("queryid").isNotNull()).select("end_date", F.col("queryid").alias("_qid"), *METRICS))
    return samples.join(queries, ["end_date", "_qid"], "left").select("end_date", *TRAINING_COLUMNS)


def model_input_table(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                      scaling: str | None = None) -> DataFrame:
    """The training table as numbers: 0/1 columns for client, gender and known queries, and scaled counters.

    Rows with a label other than 0 and 1 are left out.  Mean and deviation of each counter come from training
    users with a known query alone, and are written to ``scaling`` so that later samples can be scaled alike.
    """
    rows = training.samples_with_features(spark, root, end_date, days).where(F.col("label").isin("0", "1"))
    known = F.col("total").isNotNull()
    learned = rows.where(is_training_uid() & known).select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("counter"), F.col(m).alias("value")) for m in METRICS])).alias("c"))
    # equal values can give a tiny deviation by rounding
    deviation = F.when(F.min("c.value") < F.max("c.value"), F.stddev_pop("c.value"))
    path = scaling or scratch_path(spark, "counter-scaling")
    write_parquet(learned.groupBy("c.counter").agg(F.avg("c.value").alias("mean"), deviation.alias("deviation")), path, max_files=1)
    scales = {r.counter: r for r in spark.read.parquet(path).collect()}

    def scaled(m: str):
        if m not in scales or not scales[m].deviation:
            return F.lit(0.0).alias(m)
        return F.when(known, (F.col(m) - scales[m].mean) / scales[m].deviation).otherwise(0.0).alias(m)

    flag = lambda condition, name: F.coalesce(condition, F.lit(False)).cast("int").alias(name)
    return rows.select(
        "uid", "queryid", F.col("label").cast("int").alias("label"), F.when(is_training_uid(), "train").otherwise("test").alias("split"),
        *[flag(F.col("client") == c, c) for c in ("android", "iphone", "other")],
        flag(F.col("gender") == "1", "male"), flag(F.col("gender") == "2", "female"), flag(known, "has_query"),
        *[scaled(m) for m in METRICS])


def _one_end_date_sql(day: _dt.date) -> str:
    features = query_action_features_sql(str(day - _dt.timedelta(days=6)), str(day), ordered=False)
    return f"""
SELECT DATE '{day}' AS end_date, s.uid, s.queryid, s.label, c.client, p.gender, {quoted_metrics('q.')}
FROM ({training.TRAINING_SAMPLES_SQL}) s LEFT JOIN ({training.USER_CLIENT_FEATURES_SQL}) c ON c.uid = s.uid
LEFT JOIN ({training.USER_PROFILE_FEATURES_SQL}) p ON p.uid = s.uid
LEFT JOIN ({features}) q ON CAST(q.queryid AS VARCHAR) = s.queryid
"""


TRAINING_TABLES_BY_END_DATE_SQL = " UNION ALL ".join(
    _one_end_date_sql(_dt.date(2024, 3, 25) + _dt.timedelta(days=i)) for i in range(7))

MODEL_INPUT_TABLE_SQL = f"""
WITH r AS (SELECT *, CASE WHEN uid[-1] BETWEEN '0' AND '7' THEN 'train' ELSE 'test' END AS split, total IS NOT NULL AS known
           FROM ({training.SAMPLES_WITH_FEATURES_SQL}) WHERE label IN ('0', '1')),
s AS (SELECT {quoted_metrics('', 'avg({c}) AS "{m}_mean", CASE WHEN min({c}) < max({c}) THEN stddev_pop({c}) END AS "{m}_dev"')}
      FROM r WHERE known AND split = 'train')
SELECT uid, queryid, CAST(label AS INTEGER) AS label, split,
       coalesce(client = 'android', false)::INTEGER AS android, coalesce(client = 'iphone', false)::INTEGER AS iphone,
       coalesce(client = 'other', false)::INTEGER AS other, coalesce(gender = '1', false)::INTEGER AS male,
       coalesce(gender = '2', false)::INTEGER AS female, known::INTEGER AS has_query,
       {quoted_metrics('', 'coalesce(({c} - "{m}_mean") / "{m}_dev", 0) AS "{m}"')}
FROM r, s
"""
