"""The artist of each log record, under the name that held at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.plans.log_reports import MICROS_PER_DAY, day_start_micros


def log_artist_names(logs: DataFrame, songs: DataFrame, albums: DataFrame, history: DataFrame,
                     period_days: int = 7) -> DataFrame:
    """Every log record with its song's ``artistid`` and that artist's ``name``; null where a link is missing.

    ``history`` holds spans from ``valid_from`` to ``valid_to`` per artist (``ID``) that don't overlap.  A record that
    arrived after its log day counts for the end of that day.  Spans are repeated for each period of ``period_days``
    days of the log that they touch, so a record meets only spans of its own period, and the records of
    a busy artist are spread over all periods.
    """
    width = period_days * MICROS_PER_DAY
    owned = (songs.select("id", "albumid").join(albums.select(F.col("id").alias("albumid"), "artistid"), "albumid")
             .select("id", "artistid"))
    moment = F.least(F.unix_micros("arrived_at"), day_start_micros() + F.lit(MICROS_PER_DAY - 1))
    timed = logs.select("dt", "id", "q", "arrived_at", moment.alias("moment"))
    first, last = timed.agg(F.floor(F.min("moment") / width), F.floor(F.max("moment") / width)).first()
    start, end = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    from_period = F.greatest(F.floor(start / width), F.lit(first))
    to_period = F.least(F.coalesce(F.floor((end - 1) / width), F.lit(last)), F.lit(last))
    spans = (history.where(from_period <= to_period)
             .select(F.col("ID").alias("artistid"), F.explode(F.sequence(from_period, to_period)).alias("period"),
                     start.alias("start"), end.alias("end"), F.col("Name").alias("name")))
    records = timed.join(owned, "id", "left").withColumn("period", F.floor(F.col("moment") / width))
    holds = (F.col("r.moment") >= F.col("s.start")) & (F.col("s.end").isNull() | (F.col("r.moment") < F.col("s.end")))
    same = (F.col("r.artistid") == F.col("s.artistid")) & (F.col("r.period") == F.col("s.period"))
    return records.alias("r").join(spans.alias("s"), same & holds, "left").select(
        "r.dt", "r.id", "r.q", "r.arrived_at", "r.artistid", "s.name")
