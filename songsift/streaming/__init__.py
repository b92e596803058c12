"""Structured Streaming versions of the ingest and feature jobs.

Sources are folders that receive new Parquet files (the log in arrival
order, sample lines, the artist feed).  Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* the clean-log ingest de-duplicates with event-time state and writes
  through the exactly-once file sink;
* the other jobs write each micro-batch to a folder named after its batch
  id; a replayed batch overwrites its own folder, so restarts neither lose
  nor double count, and no unbounded state is kept in the stream.
"""
