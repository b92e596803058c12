"""Labelled training samples and their features.

The training table joins each sample to its user's platform and gender rows
and to its query's action features.  Joins carry no hints: the feature tables
grow with the user base, so adaptive execution chooses broadcast or
sort-merge from measured sizes and splits the partitions of very active
users (skew join).  The two user joins share the sample shuffle on ``uid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id_from_text
from songsift.operators.relational import (attach_features, cohort_feature_rows, cohort_lookup,
                                           distinct_keys, fill_defaults)
from songsift.schemas import METRICS, OTHER_CLIENT, TAG_VOCABULARY, TRAINING_COLUMNS, UNKNOWN_GENDER
from songsift.sources.lines import ParsedLines, first_field, line_fields, scan_delimited

POSITIVE_LABEL = "1"


def training_samples(sample_lines: DataFrame) -> ParsedLines:
    """``uid, queryid, label`` (fields 0, 1 and 3, unchanged) of each line with at
    least four fields.  Duplicates stay and labels are not validated."""
    return scan_delimited(sample_lines, {"uid": 0, "queryid": 1, "label": 3}, min_fields=4)


def query_features_by_id(query_features: DataFrame) -> DataFrame:
    """Query features keyed by their int id as ``_qid`` (rows without an id dropped)."""
    return query_features.where(F.col("queryid").isNotNull()).select(
        F.col("queryid").alias("_qid"), *METRICS)


def samples_with_features(samples: DataFrame, clients: DataFrame, profiles: DataFrame,
                          query_features: DataFrame) -> DataFrame:
    """Each sample with its user's client and gender rows and its query's counters.

    Repeated feature keys multiply rows; a miss keeps the sample with nulls.
    Keys match as text (``007`` is not ``7``).
    """
    keyed = samples.withColumn("_qid", query_id_from_text("queryid"))
    out = attach_features(keyed, [
        (clients, "uid", ["client"]),
        (profiles, "uid", ["gender"]),
        (query_features_by_id(query_features), "_qid", list(METRICS)),
    ])
    return out.select(*TRAINING_COLUMNS)


def training_table_with_taste(samples: DataFrame, clients: DataFrame, profiles: DataFrame,
                              query_features: DataFrame, user_taste: DataFrame,
                              song_taste: DataFrame) -> DataFrame:
    """The training table with the cosine between the user's taste and the query's top song.

    ``user_taste`` (by ``uid``) and ``song_taste`` (by ``song_id``) hold directions
    of length 1.  Repeated ones multiply rows; ``taste_match`` is null when either
    is missing.  All joins on ``uid`` come first, so they share one shuffle.  Songs
    join the queries, which are far fewer than the samples, so the samples are not
    shuffled once more by song.
    """
    keyed = samples.withColumn("_qid", query_id_from_text("queryid"))
    queries = query_features.where(F.col("queryid").isNotNull()).select(
        F.col("queryid").alias("_qid"), F.col("id").cast("string").alias("_song"), *METRICS)
    songs = song_taste.select(F.col("song_id").alias("_song"), F.col("direction").alias("_tags"))
    out = attach_features(keyed, [
        (clients, "uid", ["client"]),
        (profiles, "uid", ["gender"]),
        (user_taste.withColumnRenamed("direction", "_user"), "uid", ["_user"]),
        (attach_features(queries, [(songs, "_song", ["_tags"])]), "_qid", ["_tags", *METRICS]),
    ])
    cosine = F.aggregate(F.zip_with("_user", "_tags", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return out.select(*TRAINING_COLUMNS, F.when(
        cosine.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))).alias("taste_match"))


def sample_user_cohort(sample_lines: DataFrame) -> DataFrame:
    """Distinct users (text before the first tab) of all sample lines."""
    return distinct_keys(sample_lines.select(first_field("value").alias("uid")), "uid")


def sample_query_cohort(sample_lines: DataFrame) -> DataFrame:
    """Distinct query id texts (field 1) of the sample lines that have one."""
    fields = line_fields("value")
    return (sample_lines.select(fields.alias("_f"))
            .where(F.size("_f") >= 2)
            .select(F.get(F.col("_f"), F.lit(1)).alias("queryid")).distinct())


def cohort_user_clients(cohort: DataFrame, folded_clients: DataFrame) -> DataFrame:
    """Platform of each cohort user (one row per matching client line), ``other``
    when the user has none."""
    return cohort_lookup(cohort, folded_clients.select("uid", "client"), "uid",
                         {"client": OTHER_CLIENT}).select("uid", "client")


def cohort_user_genders(cohort: DataFrame, profiles: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Profile rows of the cohort's users.  A user without one yields
    ``(null, '0')``: only the profile side is projected, so its key is lost.
    With ``keep_keys`` the cohort uid is kept instead: ``(uid, '0')``."""
    features = profiles.select("uid", "gender")
    if keep_keys:
        rows = cohort_lookup(cohort, features, "uid")
    else:
        rows = cohort_feature_rows(cohort, features, "uid")
    return fill_defaults(rows.select("uid", "gender"), {"gender": UNKNOWN_GENDER})


def cohort_user_tags(cohort: DataFrame, user_tag_vectors: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Taste vectors of the cohort's users; a user without one yields an all-null
    row, or with ``keep_keys`` its uid and null tags."""
    if keep_keys:
        return cohort_lookup(cohort, user_tag_vectors, "uid").select(*user_tag_vectors.columns)
    return cohort_feature_rows(cohort, user_tag_vectors, "uid")


def cohort_query_actions(cohort: DataFrame, query_features: DataFrame) -> DataFrame:
    """Counters of each cohort query id text, all 0.0 when it has no features."""
    keyed = cohort.withColumn("_qid", query_id_from_text("queryid"))
    return cohort_lookup(keyed, query_features_by_id(query_features), "_qid",
                         {m: 0.0 for m in METRICS}).select("queryid", *METRICS)


def cohort_query_song_tags(cohort: DataFrame, query_features: DataFrame,
                           song_tag_vectors: DataFrame,
                           vocabulary: tuple[str, ...] = TAG_VOCABULARY) -> DataFrame:
    """Tag vector of the top song of each cohort query (null tags on a miss).

    The query's top item comes from the query features; song tag lines are
    keyed by the song id's decimal text.
    """
    top = query_features.select(F.col("queryid").cast("string").alias("queryid"),
                                F.col("id").cast("string").alias("_song"))
    songs = song_tag_vectors.withColumnRenamed("song_id", "_song")
    out = cohort.join(top, on="queryid", how="left").join(songs, on="_song", how="left")
    return out.select("queryid", *[F.col(f"`{t}`") for t in vocabulary])


# ---------------------------------------------------------------- reports

def _is_positive(label: str = "label"):
    return F.col(label) == F.lit(POSITIVE_LABEL)


def label_rate_by_query(samples: DataFrame) -> DataFrame:
    """Impressions, positives (label exactly ``1``) and their rate per query id text."""
    return samples.groupBy("queryid").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(_is_positive(), F.lit(1))).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("impressions"))


def label_rate_by_segment(training: DataFrame) -> DataFrame:
    """Rows, positives and rate per (client, gender) of the training table."""
    return training.groupBy("client", "gender").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_is_positive(), F.lit(1))).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("rows"))


def feature_coverage_report(samples: DataFrame, training: DataFrame) -> DataFrame:
    """One row: samples, training rows, and rows lacking client, gender or query features.

    Both inputs are reduced in one aggregate over their union (no join).
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    s = samples.select(one.alias("s"), zero.alias("r"), zero.alias("c"),
                       zero.alias("g"), zero.alias("t"))
    t = training.select(
        zero.alias("s"), one.alias("r"),
        F.col("client").isNull().cast("bigint").alias("c"),
        F.col("gender").isNull().cast("bigint").alias("g"),
        F.col("total").isNull().cast("bigint").alias("t"))
    return s.unionByName(t).agg(
        F.sum("s").alias("samples"), F.sum("r").alias("rows"), F.sum("c").alias("no_client"),
        F.sum("g").alias("no_gender"), F.sum("t").alias("no_query"))


def sample_queries_missing_features(samples: DataFrame, query_features: DataFrame) -> DataFrame:
    """Sample query id texts without query features, with their sample count."""
    per_query = samples.groupBy("queryid").agg(F.count(F.lit(1)).alias("samples"))
    keyed = per_query.withColumn("_qid", query_id_from_text("queryid"))
    known = query_features_by_id(query_features).select("_qid")
    return keyed.join(known, on="_qid", how="left_anti").select("queryid", "samples")


def label_balance(samples: DataFrame) -> DataFrame:
    """Rows and distinct users per raw label text."""
    return samples.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("users"))


def heavy_sample_users(samples: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most samples (ties to the smaller uid), with positives."""
    per_user = samples.groupBy("uid").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(_is_positive(), F.lit(1))).alias("positives"))
    order = [F.col("samples").desc(), F.col("uid").asc()]
    top = per_user.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
