"""Whole-table forms of the column functions, for pipelines written as a chain
of DataFrame transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.functions.clients import classify_client
from songsift.functions.codes import normalize_code
from songsift.functions.queryid import query_id
from songsift.functions.tags import tag_scores, tag_vector_columns
from songsift.schemas import (CLIENT_PLATFORMS, GENDER_CODES, OTHER_CLIENT, TAG_VOCABULARY,
                              UNKNOWN_GENDER)


def assign_query_ids(df: DataFrame, text_col: str = "q", out: str = "queryid") -> DataFrame:
    """Add the 31-bit query id of ``text_col``.  Apply after reducing to distinct texts."""
    return df.withColumn(out, query_id(text_col))


def classify_clients(df: DataFrame, list_col: str = "list", out: str = "client",
                     platforms: tuple[str, ...] = CLIENT_PLATFORMS, default: str = OTHER_CLIENT,
                     ignore_case: bool = False) -> DataFrame:
    """Add the platform named by the first matching entry of a client list."""
    return df.withColumn(out, classify_client(list_col, platforms, default, ignore_case))


def normalize_codes(df: DataFrame, col: str, out: str | None = None,
                    allowed: tuple[str, ...] = GENDER_CODES, default: str = UNKNOWN_GENDER) -> DataFrame:
    """Replace (or add as ``out``) a code column, keeping only exactly allowed values."""
    return df.withColumn(out or col, normalize_code(col, allowed, default))


def densify_tags(df: DataFrame, list_col: str = "list",
                 vocabulary: tuple[str, ...] = TAG_VOCABULARY) -> DataFrame:
    """Replace a ``tag:score`` list column by one float column per vocabulary tag."""
    keep = [F.col(f"`{c}`") for c in df.columns if c != list_col]
    parsed = df.select(*keep, tag_scores(list_col).alias("_tags"))
    return parsed.select(*keep, *tag_vector_columns("_tags", vocabulary))
