"""Continuous ingest of the action log into the clean day-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songsift.plans.log_reports import clean_log_columns
from songsift.schemas import METRICS
from songsift.streaming.batches import read_batches, write_batch
from songsift.streaming.sources import run_to_completion

FILES_PER_DAY = 8  # at most, of one micro-batch
LOG_COLUMNS = ["dt", "id", "q", "anttypes", "arrived_at"]
CLEAN_COLUMNS = ["dt", "id", "q", *METRICS, "arrived_at", "queryid", "late"]
CLEAN_SCHEMA = ("dt date, id bigint, q string, " + ", ".join(f"`{m}` double" for m in METRICS)
                + ", arrived_at timestamp, queryid int, late boolean, batch_id int")


def merge_new_records(batch: DataFrame, output: str, batch_id: int) -> None:
    """Append the records of a micro-batch that the clean table doesn't hold yet.

    Only the log days that the batch touches are compared.  Rows that an earlier
    try of the same batch wrote are left out of the comparison and replaced.
    """
    spark = batch.sparkSession
    new = clean_log_columns(batch.dropDuplicates(LOG_COLUMNS)).select(*CLEAN_COLUMNS).persist()
    days = [r[0] for r in new.select("dt").distinct().collect()]
    if days:
        known = read_batches(spark, output, CLEAN_SCHEMA).where(
            F.col("dt").isin(days) & (F.col("batch_id") != batch_id)).alias("known")
        same = [F.col(f"new.`{c}`").eqNullSafe(F.col(f"known.`{c}`")) for c in ("dt", "id", "q", *METRICS, "arrived_at")]
        fresh = new.alias("new").join(known, same, "left_anti")
        write_batch(fresh.repartition("dt", F.pmod(F.xxhash64("q", "id", "arrived_at"), F.lit(FILES_PER_DAY))), output, batch_id, partition_by=("dt",))
    new.unpersist()


def start_action_log_ingest(stream: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """De-duplicate log records and append them, cleaned, to ``output`` (by ``dt``).

    A repeated delivery is identical in every column.  It is recognised by the
    rows already stored for its log day, so a record counts once however late it
    comes or comes again, and no record is dropped for being late.  A batch that
    is replayed after a stop replaces its own rows.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_new_records(batch, output, int(batch_id))).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def clean_log(spark, output: str) -> DataFrame:
    """The clean table as ingested so far."""
    return read_batches(spark, output, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
