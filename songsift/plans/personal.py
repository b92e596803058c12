"""Queries ranked for each user by the chance of a click.

A logistic regression on what is known of the user (platform, gender, taste)
and of the query (action counters).  Products of both sides let the order of
queries differ between users; a plain sum would rank them alike for everyone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id_from_text
from songsift.plans.models import is_training_uid
from songsift.schemas import METRICS, TAG_VOCABULARY
from songsift.session import checkpoint_dir

USER_CATEGORIES = ["client", "gender", "segment"]
QUERY_NUMBERS = [*[f"log_{m}" for m in METRICS], "click_share", "known"]


def user_traits(samples: DataFrame, clients: DataFrame, profiles: DataFrame, tag_vectors: DataFrame) -> DataFrame:
    """One row per sample user: platform, gender and mean taste vector.

    A user with several platforms or genders gets the first in text order;
    missing ones are ``missing``, and a missing taste is all zero.  The rows are
    stored below the shared checkpoint folder: learning reads them several times.
    """
    checkpoint_dir(samples.sparkSession)
    taste = tag_vectors.groupBy("uid").agg(*[F.avg(f"`{t}`").alias(t) for t in TAG_VOCABULARY])
    joined = (samples.select("uid").distinct()
              .join(clients.groupBy("uid").agg(F.min("client").alias("client")), "uid", "left")
              .join(profiles.groupBy("uid").agg(F.min("gender").alias("gender")), "uid", "left")
              .join(taste, "uid", "left"))
    filled = joined.fillna("missing", ["client", "gender"]).fillna(0.0, list(TAG_VOCABULARY))
    return filled.withColumn("segment", F.concat_ws("|", "client", "gender")).checkpoint()


def with_query_traits(rows: DataFrame, query_features: DataFrame) -> DataFrame:
    """Adds the model's query columns to rows keyed by the int id ``_qid``."""
    features = query_features.where(F.col("queryid").isNotNull()).select(F.col("queryid").alias("_qid"), *METRICS)
    joined = rows.join(features, "_qid", "left")
    logs = {m: F.log1p(F.coalesce(F.col(m), F.lit(0.0))) for m in METRICS}
    return joined.select(
        *rows.columns, *[logs[m].alias(f"log_{m}") for m in METRICS],
        (logs["click"] - logs["total"]).alias("click_share"), F.col("total").isNotNull().cast("double").alias("known"),
        F.least(F.floor(logs["total"] * 2), F.lit(12)).cast("string").alias("total_bin"))


def labelled_pairs(samples: DataFrame, users: DataFrame, query_features: DataFrame) -> DataFrame:
    """Samples labelled ``0`` or ``1`` with the traits of their user and query."""
    rows = samples.where(F.col("label").isin("0", "1")).withColumn("_qid", query_id_from_text("queryid"))
    return with_query_traits(rows, query_features).join(users, "uid").withColumn("y", F.col("label").cast("double"))


def fit_click_chance(pairs: DataFrame) -> PipelineModel:
    """Learn the chance of label ``1`` from the pairs of training users."""
    categories = [*USER_CATEGORIES, "total_bin"]
    return Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=[f"{c}_index" for c in categories], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in categories], outputCols=[f"{c}_vector" for c in categories]),
        VectorAssembler(inputCols=[*[f"{c}_vector" for c in USER_CATEGORIES], *TAG_VOCABULARY], outputCol="user"),
        VectorAssembler(inputCols=["log_total", "click_share"], outputCol="response"),
        Interaction(inputCols=["user", "response"], outputCol="fit"),
        VectorAssembler(inputCols=["user", "total_bin_vector", *QUERY_NUMBERS, "fit"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.01),
    ]).fit(pairs.where(is_training_uid()))


def click_chance(model: PipelineModel, pairs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each pair and its ``score``, the chance of a click."""
    return model.transform(pairs).select(*columns, vector_to_array("probability")[1].alias("score"))


def _weighted(vector: str, weights: list[float]) -> Column:
    """Sum of the entries of an ML vector, each times its weight."""
    products = F.zip_with(vector_to_array(vector), F.lit(weights), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def rank_for_users(model: PipelineModel, users: DataFrame, candidates: DataFrame, query_features: DataFrame) -> DataFrame:
    """Every candidate query ranked for every user, ties to the smaller id.

    The model is linear before its last step: a user's part, a query's part and the
    user's responses to two numbers of the query.  The parts are computed once per
    user and once per query, so a pair costs two products.  ``candidates`` is a
    top-k report, so its ``k`` rows are safe to send to all tasks; each user's
    ranking is made from the user's own row, and no pair is shuffled.
    """
    *encoders, _, _, _, regression = model.stages
    inputs = PipelineModel(encoders)
    queries = with_query_traits(candidates.select("queryid", F.col("queryid").alias("_qid")), query_features)
    nobody = queries.select("*", *[F.lit("missing").alias(c) for c in USER_CATEGORIES], *[F.lit(0.0).alias(t) for t in TAG_VOCABULARY])
    encoded_users = inputs.transform(users.withColumn("total_bin", F.lit("0")))

    indexer = encoders[0]
    bins = len(indexer.labelsArray[-1])
    weights = [float(w) for w in regression.coefficients]
    n = (len(weights) - bins - len(QUERY_NUMBERS)) // 3
    own, rest, fit = weights[:n], weights[n:-2 * n], weights[-2 * n:]
    numbers = sum((F.col(c) * w for c, w in zip(QUERY_NUMBERS, rest[bins:])), F.lit(float(regression.intercept)))
    query = F.struct("queryid", (_weighted("total_bin_vector", rest[:bins]) + numbers).alias("base"), "log_total", "click_share")
    offered = inputs.transform(nobody).agg(F.collect_list(query).alias("_queries"))

    parts = encoded_users.select("uid", _weighted("user", own).alias("_base"), _weighted("user", fit[0::2]).alias("_total"),
                                 _weighted("user", fit[1::2]).alias("_share"))
    score = lambda q: 1 / (1 + F.exp(-(F.col("_base") + q["base"] + F.col("_total") * q["log_total"]
                                       + F.col("_share") * q["click_share"])))
    ranked = F.sort_array(F.transform("_queries", lambda q: F.struct((-score(q)).alias("below"), q["queryid"].alias("queryid"))))
    return parts.crossJoin(F.broadcast(offered)).select("uid", F.posexplode(ranked).alias("_place", "_query")).select(
        "uid", "_query.queryid", (-F.col("_query.below")).alias("score"), (F.col("_place") + 1).alias("rank"))
