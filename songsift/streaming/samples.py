"""Sample lines arriving as a stream, enriched with static user and query features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from songsift.plans import training
from songsift.streaming.batches import read_batches, write_batch
from songsift.streaming.sources import run_to_completion


def start_enriched_samples(stream: DataFrame, clients: DataFrame, profiles: DataFrame,
                           query_features: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Parse each micro-batch of sample lines, join it to the feature tables and
    write rows and quarantined lines under ``output/rows`` and
    ``output/quarantine``, one folder per batch.

    The feature tables should be materialised (for example read from Parquet)
    so that each micro-batch joins stored rows instead of recomputing them.
    """
    base = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = training.training_samples(batch)
            rows = training.samples_with_features(parsed.rows, clients, profiles, query_features)
            write_batch(rows, f"{base}/rows", batch_id)
            write_batch(parsed.rejects, f"{base}/quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def enriched_samples(spark: SparkSession, output: str) -> DataFrame:
    """All enriched rows written so far."""
    return read_batches(spark, f"{output.rstrip('/')}/rows").drop("batch_id")


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """All sample lines rejected so far."""
    return read_batches(spark, f"{output.rstrip('/')}/quarantine").drop("batch_id")
