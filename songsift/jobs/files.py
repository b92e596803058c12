"""Jobs over files as upstream systems deliver them.

The search log comes as one folder of JSON lines per day, users and samples as
tab-separated text, the artist feed as JSON lines.  The results equal those of
the jobs over Parquet tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songsift.jobs.catalog import DEFAULT_NOW, recent_albums, song_durations
from songsift.jobs.search_log import DEFAULT_DAYS, DEFAULT_END_DATE
from songsift.jobs.training import samples_with_features_from_handoffs
from songsift.plans import catalog, training, users
from songsift.plans.query_features import query_action_features
from songsift.schemas import ANTTYPES_TYPE, METRICS
from songsift.sources.days import scan_trailing_day_directories
from songsift.sources.lines import ParsedLines, read_lines
from songsift.sources.sinks import beside, replace_folder, write_csv, write_json
from songsift.sources.tables import read_artist_feed_json, scan_csv

BAD_JSON = "bad_json"
LOG_RECORD = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("q", T.StringType()),
    T.StructField("anttypes", ANTTYPES_TYPE), T.StructField("_bad", T.StringType())])


def read_log_folders(spark: SparkSession, folder: str, end_date: str | _dt.date, days: int,
                     skip_missing: bool = False) -> ParsedLines:
    """The log of the ``days`` day folders (``yyyy-MM-dd``) that end at ``end_date``.

    Only these folders are read.  An absent field is null, a blank line is no
    record, and a line that isn't a JSON record of the log is rejected.
    """
    lines = scan_trailing_day_directories(spark, folder, end_date, days, file_format="text",
                                          skip_missing=skip_missing).where(F.trim("value") != "")
    record = F.from_json("value", LOG_RECORD, {"columnNameOfCorruptRecord": "_bad"})
    parsed = lines.select("dt", "value", record.alias("r"))
    return ParsedLines(
        rows=parsed.where(F.col("r._bad").isNull()).select("dt", "r.id", "r.q", "r.anttypes"),
        rejects=parsed.where(F.col("r._bad").isNotNull()).select("value", F.lit(BAD_JSON).alias("reason")))


def run_training_table_from_files(spark: SparkSession, log_folder: str, samples: str, clients: str, profiles: str,
                                  output: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                                  skip_missing: bool = False) -> DataFrame:
    """Build the labelled training table from files, with CSV files between the steps.

    Below ``output``, which is replaced as a whole once complete: ``query_features``,
    ``samples``, ``clients``, ``profiles``, ``cohort_query_actions``, ``training`` (all
    CSV with header) and the rejected lines of each input in ``quarantine``.
    Returns the training table as stored.
    """
    log = read_log_folders(spark, log_folder, end_date, days, skip_missing)
    parsed = {
        "samples": training.training_samples(read_lines(spark, samples)),
        "clients": users.user_client_features(read_lines(spark, clients)),
        "profiles": users.user_profile_features(read_lines(spark, profiles)),
        "query_features": ParsedLines(query_action_features(log.rows), log.rejects),
    }
    out = beside(output, "staging")
    for name, lines in parsed.items():
        write_csv(lines.rows, f"{out}/{name}")
        write_csv(lines.rejects, f"{out}/quarantine/{name}")
    features = scan_csv(spark, f"{out}/query_features", parsed["query_features"].rows.schema)
    cohort = training.sample_query_cohort(read_lines(spark, samples))
    write_csv(training.cohort_query_actions(cohort, features.select("queryid", *METRICS)), f"{out}/cohort_query_actions")
    table = samples_with_features_from_handoffs(
        spark, *[f"{out}/{name}" for name in ("samples", "clients", "profiles", "query_features")])
    write_csv(table, f"{out}/training")
    replace_folder(spark, out, output.rstrip("/"))
    return scan_csv(spark, f"{output.rstrip('/')}/training", table.schema)


def run_catalog_export(spark: SparkSession, root: str, artist_feed: str, output: str, now: str = DEFAULT_NOW,
                       recent_days: int = 30, zone: str = "UTC") -> DataFrame:
    """Publish recent albums, artist aliases and song durations of one moment together.

    Albums, songs and audio are tables below ``root``; ``artist_feed`` holds JSON
    lines.  ``output`` is replaced as a whole once all three are written as JSON
    lines.  Returns one row ``output, id, name, time`` per published record.
    """
    exports = {
        "recent_albums": (recent_albums(spark, root, now, recent_days, zone), 1),
        "artist_aliases": (catalog.artist_aliases(read_artist_feed_json(spark, artist_feed)), 1),
        "song_durations": (song_durations(spark, root), 32),
    }
    out = beside(output, "staging")
    for name, (rows, files) in exports.items():
        write_json(rows, f"{out}/{name}", max_files=files)
    replace_folder(spark, out, output.rstrip("/"))
    stored = {name: spark.read.schema(rows.schema).json(f"{output.rstrip('/')}/{name}")
              for name, (rows, _) in exports.items()}
    no_name, no_time = F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("time")
    albums = stored["recent_albums"].select(F.lit("recent_albums").alias("output"), "id", "name", no_time)
    artists = stored["artist_aliases"].select(F.lit("artist_aliases").alias("output"), F.col("ID").alias("id"),
                                              F.col("Name").alias("name"), no_time)
    songs = stored["song_durations"].select(F.lit("song_durations").alias("output"), "id", no_name,
                                            F.col("time").cast("bigint").alias("time"))
    return albums.unionAll(artists).unionAll(songs)
