"""Validation of the exported line files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.plans.training import training_samples
from songsift.plans.users import client_rows, profile_rows, tag_line_rows


def malformed_lines(sample_lines: DataFrame, client_lines: DataFrame, profile_lines: DataFrame,
                    user_tag_lines: DataFrame, song_tag_lines: DataFrame) -> DataFrame:
    """Every line the parsers reject, with its source table and reason."""
    parts = [
        ("sample_lines", training_samples(sample_lines).rejects),
        ("client_lines", client_rows(client_lines).rejects),
        ("profile_lines", profile_rows(profile_lines).rejects),
        ("user_tag_lines", tag_line_rows(user_tag_lines, "uid").rejects),
        ("song_tag_lines", tag_line_rows(song_tag_lines, "song_id").rejects),
    ]
    out = None
    for source, rejects in parts:
        df = rejects.select(F.lit(source).alias("source"), "value", "reason")
        out = df if out is None else out.unionByName(df)
    return out


def malformed_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per source and reason."""
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))
