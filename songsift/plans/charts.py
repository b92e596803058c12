"""Artist charts, artist history and search-box suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songsift.functions.queryid import query_id
from songsift.plans.log_reports import distinct_records
from songsift.schemas import VALID_STATUS


def weekly_artist_chart(logs: DataFrame, songs: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Artists ranked per week (from Monday) by the actions on their songs after a search.

    Repeated deliveries count once.  Sums per query text come first, so the id
    hash runs once per text and a busy artist shuffles one row per text and task.
    """
    owned = songs.select("id", "albumid").join(
        albums.where(F.col("artistid").isNotNull()).select(F.col("id").alias("albumid"), "artistid"), "albumid")
    per_text = (distinct_records(logs.where(F.col("id").isNotNull())).join(owned, "id")
                .groupBy(F.trunc("dt", "week").alias("week"), "artistid", "q")
                .agg(F.sum(F.coalesce("anttypes.total", F.lit(0.0))).alias("actions")))
    per_query = per_text.groupBy("week", "artistid", query_id("q").alias("queryid")).agg(F.sum("actions").alias("actions"))
    totals = per_query.groupBy("week", "artistid").agg(F.sum("actions").alias("actions"), F.count("queryid").alias("queries"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("week").orderBy(F.desc("actions"), "artistid")))
    before = ranked.select(F.date_add("week", 7).alias("week"), "artistid", F.col("rank").alias("previous_rank"))
    names = artists.select(F.col("ID").alias("artistid"), F.col("Name").alias("name"))
    return (ranked.join(before, ["week", "artistid"], "left").join(names, "artistid", "left")
            .select("week", "artistid", "name", "actions", "queries", "rank", "previous_rank"))


def artist_alias_history(feed: DataFrame) -> DataFrame:
    """Spans in which an artist kept one name and alias text.

    Of an artist's records with equal time, deletes win over updates over adds,
    then the greater values.  A span ends at the next change, a removal included;
    ``valid_to`` is null while it lasts.
    """
    record = F.struct(F.element_at(F.create_map(F.lit("ADD"), F.lit(0), F.lit("UPDATE"), F.lit(1), F.lit("DELETE"), F.lit(2)),
                                   F.col("op")).alias("priority"),
                      *[F.col(f"dataFields.{c}").alias(c) for c in ("Name", "AliasKeyword", "Valid")])
    moments = (feed.where(F.col("dataFields.ID").isNotNull() & F.col("op").isin("ADD", "UPDATE", "DELETE"))
               .groupBy(F.col("dataFields.ID").alias("ID"), "ts").agg(F.max(record).alias("r")))
    known = (F.col("r.priority") < 2) & F.coalesce(F.col("r.Valid") == VALID_STATUS, F.lit(False))
    states = moments.select("ID", "ts", F.when(known, F.struct("r.Name", "r.AliasKeyword")).alias("state"))
    by_time = Window.partitionBy("ID").orderBy("ts")
    changes = states.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (changes.withColumn("valid_to", F.lead("ts").over(by_time)).where("state IS NOT NULL")
            .select("ID", "state.Name", "state.AliasKeyword", F.col("ts").alias("valid_from"), "valid_to"))


def searched_texts(logs: DataFrame) -> DataFrame:
    """How many log records hold each text; case and extra blanks don't matter, and repeated deliveries count once."""
    text = F.trim(F.regexp_replace(F.lower("q"), " +", " "))
    return (distinct_records(logs.where(F.col("q").isNotNull())).groupBy(text.alias("text")).agg(F.count("*").alias("rows"))
            .where("text != ''"))


def query_completions(logs: DataFrame, typed: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` most searched texts for each beginning of up to ``typed`` characters.

    The rank limit is applied in every task before the shuffle, so short beginnings,
    which most texts share, stay small.
    """
    begun = searched_texts(logs).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.char_length("text"), F.lit(typed))),
        lambda n: F.substring("text", F.lit(1), n))).alias("prefix"), "text", "rows")
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("rows"), "text"))
    return begun.withColumn("rank", rank).where(F.col("rank") <= k)
