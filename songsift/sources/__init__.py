"""Readers and writers: Parquet tables, JSON, CSV, tab-separated line files,
day-window scans of the search log, and atomic publication of outputs."""
