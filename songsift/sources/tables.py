"""Table readers (Parquet, JSON lines, CSV with header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from songsift import schemas
from songsift.sources.sinks import CSV_OPTIONS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema.

    Filters and projections applied later reach the scan (``PushedFilters``,
    ``ReadSchema``), so callers should select and filter on bare columns.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table of a table folder."""
    return scan_parquet(spark, table_path(root, name))


def scan_json(spark: SparkSession, paths: str | list[str],
              schema: T.StructType | None = None, on_malformed: str = "fail") -> DataFrame:
    """Read JSON lines.  Without a schema Spark infers one (an extra pass).

    ``on_malformed`` is ``"fail"`` (stop on a corrupt line) or ``"drop"``.
    """
    mode = {"fail": "FAILFAST", "drop": "DROPMALFORMED"}[on_malformed]
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def scan_csv(spark: SparkSession, path: str | list[str],
             schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header line; every column is a string unless a schema is given.

    Text comes back as :func:`songsift.sources.sinks.write_csv` wrote it: an
    empty field is null and ``""`` is empty text.  Quoted values may span lines.
    """
    # With the default null value, "", the reader would turn empty text into null.
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_action_log(spark: SparkSession, root: str) -> DataFrame:
    """The search-action log of a table folder, read with its declared schema."""
    return spark.read.schema(schemas.ACTION_LOG_SCHEMA).parquet(table_path(root, "action_log"))


def read_artist_feed(spark: SparkSession, root: str) -> DataFrame:
    """The artist change feed of a table folder, read with its declared nested schema."""
    return spark.read.schema(schemas.ARTIST_FEED_SCHEMA).parquet(table_path(root, "artist_feed"))


def read_artist_feed_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The artist change feed stored as JSON lines, read with its declared nested schema."""
    return scan_json(spark, paths, schema=schemas.ARTIST_FEED_SCHEMA)
