"""How songs are listened to, from a log of single plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def song_play_rates(plays: DataFrame, durations: DataFrame) -> DataFrame:
    """The mean share of each played song that a play lasts.

    ``plays`` (``id``, ``seconds``) has a row per play; repeated rows are further plays.  ``durations``
    (``id``, ``time`` in milliseconds) names the songs.  Plays of unknown songs are left out.  A play is
    rated if its length is a finite number of 0 or more and its song has a duration above 0.  Shares above
    1 are kept: a song may be replayed in part.  If a song has several durations, the longest counts.

    Plays are reduced to one row per song before they meet the durations, so a hit that gets a third of
    all plays sends one row per task.
    """
    good = F.col("seconds").between(F.lit(0.0), F.lit(1.7976931348623157e308))
    per_song = plays.groupBy("id").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(good, 1)).alias("_good"),
        F.avg(F.when(good, F.col("seconds"))).alias("_seconds"))
    longest = durations.groupBy("id").agg(F.max("time").alias("_time"))
    timed = F.coalesce(F.col("_time") > 0, F.lit(False))
    return per_song.join(longest, "id").select(
        "id", "plays", F.when(timed, F.col("_good")).otherwise(F.lit(0)).cast("long").alias("rated"),
        F.when(timed, F.col("_seconds") / (F.col("_time") / 1000)).alias("play_rate"))
