"""The artist alias table maintained from the change feed, in batches or as a stream.

The persistent table keeps, per artist ID, the winning feed record (adds,
updates, deletes and invalid records alike), so that records arriving later
are ordered correctly against it.  Each merge writes a new version folder
``<table>/version=<n>/``; readers use the newest complete version.  Merging
is a per-ID "latest record wins" aggregate, so applying the same records
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songsift.operators.relational import asc, desc, top_per_group
from songsift.plans.catalog import OP_PRIORITY
from songsift.schemas import VALID_STATUS
from songsift.sources.sinks import SUCCESS_MARKER, FileSystem
from songsift.streaming.sources import run_to_completion

STATE_SCHEMA = "ID bigint, op string, ts timestamp, Name string, AliasKeyword string, Valid bigint"


def _records(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("dataFields.ID").isNotNull() & F.col("op").isin(*OP_PRIORITY)).select(
        F.col("dataFields.ID").alias("ID"), "op", "ts",
        F.col("dataFields.Name").alias("Name"),
        F.col("dataFields.AliasKeyword").alias("AliasKeyword"),
        F.col("dataFields.Valid").alias("Valid"))


def winning_records(records: DataFrame) -> DataFrame:
    """Per ID the last record by ts; at equal ts DELETE > UPDATE > ADD."""
    priority = F.coalesce(*[F.when(F.col("op") == F.lit(op), F.lit(p)) for op, p in OP_PRIORITY.items()])
    ranked = records.withColumn("_priority", priority)
    best = top_per_group(ranked, ["ID"], [
        *desc(F.unix_micros("ts")), *desc("_priority"),
        *asc("Name"), *asc("AliasKeyword"), *asc("Valid")])
    return best.drop("_priority")


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    fs = FileSystem(spark, table)
    if not fs.exists(table):
        return []
    statuses = fs._fs.listStatus(jvm.org.apache.hadoop.fs.Path(table))
    out = []
    for st in statuses:
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(f"{table.rstrip('/')}/{name}/{SUCCESS_MARKER}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete state version (below ``before`` if given)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table.rstrip('/')}/version={versions[-1]}")


def merge_artist_records(spark: SparkSession, table: str, feed: DataFrame, version: int) -> None:
    """Merge feed records into the state table as ``version`` (built on the newest
    complete version below it)."""
    current = latest_state(spark, table, before=version)
    incoming = _records(feed)
    merged = incoming if current is None else current.unionByName(incoming)
    winning_records(merged).write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={version}")


def alias_table(spark: SparkSession, table: str) -> DataFrame:
    """The current artists: ID, Name, AliasKeyword, ts of the latest state."""
    state = latest_state(spark, table)
    if state is None:
        return spark.createDataFrame([], "ID bigint, Name string, AliasKeyword string, ts timestamp")
    return state.where(F.col("op").isin("ADD", "UPDATE") & (F.col("Valid") == F.lit(VALID_STATUS))) \
        .select("ID", "Name", "AliasKeyword", "ts")


def upsert_feed(spark: SparkSession, table: str, feed: DataFrame) -> int:
    """Merge a batch of feed records as the next version; returns that version."""
    versions = _versions(spark, table)
    version = (versions[-1] + 1) if versions else 0
    merge_artist_records(spark, table, feed, version)
    return version


def start_artist_alias_upsert(stream: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of the streamed feed into the table as its next version.

    The table may already hold artists.  A batch that is replayed after a stop is
    merged once more, which changes nothing.  Of the versions that this run writes,
    the last two stay, so that a reader of the one before can finish.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written.append(upsert_feed(spark, table, batch))
        if len(written) > 2:
            old = f"{table.rstrip('/')}/version={written.pop(0)}"
            FileSystem(spark, old).delete_own(old)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


__all__ = ["alias_table", "merge_artist_records", "start_artist_alias_upsert",
           "upsert_feed", "winning_records"]
