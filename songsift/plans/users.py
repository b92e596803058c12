"""User features from the exported line files: platform, gender, taste.

Every step here is a projection over lines (no shuffle) except the reports
that group by user or by raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.clients import classify_client
from songsift.functions.codes import normalize_code
from songsift.functions.tags import tag_scores, tag_vector_columns, valid_tag_list
from songsift.operators.features import densify_tags
from songsift.schemas import TAG_VOCABULARY
from songsift.sources.lines import ParsedLines, line_fields, scan_delimited

BAD_SCORE = "bad_score"


def client_rows(client_lines: DataFrame) -> ParsedLines:
    """``uid, list`` of each client line with at least two fields."""
    return scan_delimited(client_lines, {"uid": 0, "list": 1}, min_fields=2)


def profile_rows(profile_lines: DataFrame) -> ParsedLines:
    """``uid, raw`` (the raw gender field) of each profile line with at least three fields."""
    return scan_delimited(profile_lines, {"uid": 0, "raw": 2}, min_fields=3)


def user_client_features(client_lines: DataFrame, ignore_case: bool = False) -> ParsedLines:
    """Platform of each client line: ``iphone``, ``android`` or ``other``.

    Case-sensitive by default (``iPhone`` matches nothing); ``ignore_case``
    lower-cases the list first.  Repeated users give one row per line.
    """
    parsed = client_rows(client_lines)
    rows = parsed.rows.select("uid", classify_client("list", ignore_case=ignore_case).alias("client"))
    return ParsedLines(rows=rows, rejects=parsed.rejects)


def user_profile_features(profile_lines: DataFrame) -> ParsedLines:
    """Normalised gender code (``0``, ``1``, ``2``) of each profile line."""
    parsed = profile_rows(profile_lines)
    rows = parsed.rows.select("uid", normalize_code("raw").alias("gender"))
    return ParsedLines(rows=rows, rejects=parsed.rejects)


def client_case_disagreement(client_lines: DataFrame) -> DataFrame:
    """Client lines whose case-sensitive and case-insensitive platforms differ."""
    rows = client_rows(client_lines).rows.select(
        "uid",
        classify_client("list").alias("strict"),
        classify_client("list", ignore_case=True).alias("folded"),
    )
    return rows.where(F.col("strict") != F.col("folded"))


def user_client_conflicts(client_lines: DataFrame) -> DataFrame:
    """Users whose client lines give at least two distinct (case-insensitive) platforms."""
    rows = client_rows(client_lines).rows.select(
        "uid", classify_client("list", ignore_case=True).alias("client"))
    per_user = rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("client")).alias("classes"),
    )
    return per_user.where(F.size("classes") >= 2)


def profile_gender_distribution(profile_lines: DataFrame) -> DataFrame:
    """Profile lines and distinct users per raw gender field and its normalised code."""
    rows = profile_rows(profile_lines).rows.select(
        "uid", "raw", normalize_code("raw").alias("gender"))
    return rows.groupBy("raw", "gender").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("uid").alias("n_users"))


def tag_line_rows(tag_lines: DataFrame, key: str = "uid") -> ParsedLines:
    """``key, list`` of each well-formed tag line, and the rejected lines.

    A line needs two fields, and every non-empty list entry a decimal score.
    """
    fields = line_fields("value")
    parsed = tag_lines.select(
        F.col("value"),
        F.get(fields, F.lit(0)).alias(key),
        F.get(fields, F.lit(1)).alias("list"),
        F.size(fields).alias("_n"),
    ).select(
        "value", key, "list",
        F.when(F.col("_n") < 2, F.lit("too_few_fields"))
        .when(~valid_tag_list("list"), F.lit(BAD_SCORE)).alias("reason"),
    )
    return ParsedLines(
        rows=parsed.where(F.col("reason").isNull()).select(key, "list"),
        rejects=parsed.where(F.col("reason").isNotNull()).select("value", "reason"),
    )


def tag_vectors(tag_lines: DataFrame, key: str = "uid",
                vocabulary: tuple[str, ...] = TAG_VOCABULARY) -> ParsedLines:
    """Dense taste vector (one float column per vocabulary tag) of each well-formed line."""
    parsed = tag_line_rows(tag_lines, key)
    return ParsedLines(rows=densify_tags(parsed.rows, "list", vocabulary), rejects=parsed.rejects)


def taste_directions(tag_lines: DataFrame, key: str) -> DataFrame:
    """``key, direction``: the taste vector of each well-formed line scaled to length 1.

    ``direction`` is null when no vocabulary tag scores.  The product of two
    directions is their cosine.
    """
    parsed = tag_line_rows(tag_lines, key).rows.select(key, tag_scores("list", "double").alias("_tags"))
    scores = parsed.select(key, F.array(*tag_vector_columns("_tags")).cast("array<double>").alias("_scores"))
    # Dividing by the largest score first keeps squares of very large or small scores finite.
    largest = scores.withColumn("_largest", F.array_max(F.transform("_scores", F.abs)))
    scaled = largest.select(key, F.when(F.col("_largest") > 0, F.transform(
        "_scores", lambda x: x / F.col("_largest"))).alias("_scores"))
    length = F.sqrt(F.aggregate("_scores", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("_length", length).select(
        key, F.transform("_scores", lambda x: x / F.col("_length")).alias("direction"))


def user_top_tags(tag_lines: DataFrame, n: int = 3,
                  vocabulary: tuple[str, ...] = TAG_VOCABULARY) -> DataFrame:
    """The ``n`` strongest tags (score above 0) of each well-formed user tag line,
    ties to the earlier vocabulary position; fewer rows when fewer tags score."""
    vectors = tag_vectors(tag_lines, "uid", vocabulary).rows
    entries = F.array(*[
        F.struct(F.col(f"`{name}`").alias("score"), F.lit(-i).alias("neg_pos"), F.lit(name).alias("tag"))
        for i, name in enumerate(vocabulary)
    ])
    best = F.slice(F.reverse(F.array_sort(F.filter(entries, lambda e: e["score"] > 0))), 1, int(n))
    return vectors.select("uid", F.posexplode(best).alias("_i", "_e")).select(
        "uid", (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_e.tag").alias("tag"), F.col("_e.score").alias("score"))
