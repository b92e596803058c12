"""Taste vectors for users without taste tags, from the songs behind the queries they clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.tags import tag_scores, tag_vector_columns
from songsift.plans.training import POSITIVE_LABEL
from songsift.plans.users import tag_line_rows
from songsift.schemas import TAG_VOCABULARY


def user_taste_from_clicks(samples: DataFrame, user_tag_lines: DataFrame, song_tag_lines: DataFrame,
                           query_features: DataFrame) -> DataFrame:
    """``uid, tag, score``: the mean tag vector of the songs behind a user's clicks, scores above 0 only.

    Only users without a well-formed line in ``user_tag_lines`` get one.  Every clicked sample and every
    line of its query's top song counts once; a click whose song has no line counts for nothing.

    Clicks are counted per user and query, and tag lines summed per song, before they are joined, so
    neither busy users nor popular songs multiply rows.
    """
    clicks = samples.where(F.col("label") == POSITIVE_LABEL).groupBy("uid", "queryid").agg(
        F.count(F.lit(1)).alias("_clicks"))
    tagged = tag_line_rows(user_tag_lines, "uid").rows.select("uid")
    top = query_features.where("id IS NOT NULL").select(
        F.col("queryid").cast("string").alias("queryid"), F.col("id").cast("string").alias("_song"))
    tags = range(len(TAG_VOCABULARY))
    vectors = tag_line_rows(song_tag_lines, "_song").rows.select("_song", tag_scores("list", "double").alias("_tags"))
    songs = vectors.select("_song", *[c.cast("double").alias(f"_{i}") for i, c in enumerate(tag_vector_columns("_tags"))])
    songs = songs.groupBy("_song").agg(F.count(F.lit(1)).alias("_lines"), *[F.sum(f"_{i}").alias(f"_{i}") for i in tags])
    users = clicks.join(tagged, "uid", "left_anti").join(top, "queryid").join(songs, "_song").groupBy("uid").agg(
        F.sum(F.col("_clicks") * F.col("_lines")).alias("_n"),
        *[F.sum(F.col("_clicks") * F.col(f"_{i}")).alias(f"_{i}") for i in tags])
    entries = F.array(*[F.struct(F.lit(name).alias("tag"), (F.col(f"_{i}") / F.col("_n")).alias("score"))
                        for i, name in enumerate(TAG_VOCABULARY)])
    return users.select("uid", F.explode(F.filter(entries, lambda e: e["score"] > 0)).alias("_e")).select(
        "uid", "_e.tag", "_e.score")


def taste_lines(tastes: DataFrame) -> DataFrame:
    """``uid, tag, score`` rows as lines ``uid \\t tag:score,...`` in column ``value``, strongest tag first.

    Scores are written as decimals without an exponent, which is what the parser of tag lines accepts.
    """
    number = F.regexp_replace(F.format_string("%.18f", "score"), "[.]?0+$", "")
    entry = F.struct(-F.col("score"), F.col("tag"), F.concat("tag", F.lit(":"), number).alias("text"))
    per_user = tastes.groupBy("uid").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return per_user.select(F.concat("uid", F.lit("\t"), F.array_join("_entries.text", ",")).alias("value"))
