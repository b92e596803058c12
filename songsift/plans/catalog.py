"""Catalogue extracts: recent albums, artist names and aliases, song durations.

Catalogue tables are dimension-sized but still grow with the service, so no
join is forced to broadcast; adaptive execution broadcasts a side only when
its measured size is under the session's threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.operators.relational import (asc, desc, filter_change_feed, filter_recent,
                                           filter_valid, lookup_inner, project_fields,
                                           top_per_group)
from songsift.schemas import VALID_STATUS

ALBUM_FEED_COLUMNS = ("id", "artistid", "name", "artistname", "artists", "score", "fee")
MILLIS_PER_DAY = 86_400_000

# Priority of feed operations that share one timestamp: a delete beats an
# update, which beats an add.
OP_PRIORITY = {"DELETE": 3, "UPDATE": 2, "ADD": 1}


def recent_albums(albums: DataFrame, now: _dt.datetime, recent_days: int = 30,
                  zone: str = "UTC") -> DataFrame:
    """Valid albums (id > 0, valid = 99) published from local midnight
    ``recent_days`` calendar days before ``now`` up to ``now``, both inclusive."""
    valid = filter_valid(albums, "valid", ["id"], VALID_STATUS)
    return filter_recent(valid, "publishtime", recent_days, now, zone).select(*ALBUM_FEED_COLUMNS)


def artist_aliases(feed: DataFrame) -> DataFrame:
    """Name and alias text of every valid ``ADD`` record; the feed is filtered, not replayed."""
    return project_fields(filter_change_feed(feed, "ADD", VALID_STATUS),
                          ["dataFields.ID", "dataFields.Name", "dataFields.AliasKeyword"])


def valid_songs(songs: DataFrame) -> DataFrame:
    """Songs with valid = 99, albumid > 0 and id > 0."""
    return filter_valid(songs, "valid", ["albumid", "id"], VALID_STATUS)


def song_durations(songs: DataFrame, audio: DataFrame, keep_album: bool = False) -> DataFrame:
    """Duration of each valid song whose audio file exists (``songs.musicid = audio.id``)."""
    s = valid_songs(songs).select("id", "musicid", "albumid")
    joined = lookup_inner(s, audio, "musicid", "id", ["time"])
    cols = ["id", "time"] + (["albumid"] if keep_album else [])
    return joined.select(*cols)


def album_total_duration(songs: DataFrame, audio: DataFrame) -> DataFrame:
    """Timed valid songs and their summed duration per album (null when no song
    has a duration)."""
    return song_durations(songs, audio, keep_album=True).groupBy("albumid").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("time").alias("total_time"))


def current_artists(feed: DataFrame) -> DataFrame:
    """Replay the change feed as upserts and deletes: the current record per artist.

    Per ID the last record by ts wins; at equal ts a DELETE beats an UPDATE,
    which beats an ADD.  The artist is present when that record is an ADD or
    UPDATE with Valid = 99.  Replaying the same records twice gives the same
    table.
    """
    priority = F.coalesce(*[F.when(F.col("op") == F.lit(op), F.lit(p))
                            for op, p in OP_PRIORITY.items()])
    records = feed.where(F.col("dataFields.ID").isNotNull() & F.col("op").isin(*OP_PRIORITY)).select(
        F.col("dataFields.ID").alias("ID"), "op", "ts",
        F.col("dataFields.Name").alias("Name"),
        F.col("dataFields.AliasKeyword").alias("AliasKeyword"),
        F.col("dataFields.Valid").alias("Valid"),
        priority.alias("_priority"),
    )
    last = top_per_group(records, ["ID"], [
        *desc(F.unix_micros("ts")), *desc("_priority"),
        *asc("Name"), *asc("AliasKeyword"), *asc("Valid"),
    ])
    return last.where(F.col("op").isin("ADD", "UPDATE") & (F.col("Valid") == F.lit(VALID_STATUS))
                      ).select("ID", "Name", "AliasKeyword", "ts")


def artist_alias_index(artists: DataFrame) -> DataFrame:
    """One row per (artist, alias): the name and every trimmed, non-empty piece of
    the comma-joined aliases; ``is_name`` marks the name."""
    pieces = F.transform(F.split(F.coalesce(F.col("AliasKeyword"), F.lit("")), ",", -1),
                         lambda p: F.struct(F.trim(p).alias("alias"), F.lit(False).alias("is_name")))
    name = F.array(F.struct(F.col("Name").alias("alias"), F.lit(True).alias("is_name")))
    rows = artists.select("ID", F.explode(F.concat(name, pieces)).alias("_a")).select(
        "ID", F.col("_a.alias").alias("alias"), F.col("_a.is_name").alias("is_name"))
    rows = rows.where(F.col("alias").isNotNull() & (F.col("alias") != F.lit("")))
    return rows.groupBy("ID", "alias").agg(F.max("is_name").alias("is_name"))


def artist_recent_album_counts(recent: DataFrame, artists: DataFrame) -> DataFrame:
    """Recent albums per artist with the artist's current name."""
    counts = recent.where(F.col("artistid").isNotNull()).groupBy("artistid").agg(
        F.count(F.lit(1)).alias("albums"))
    names = artists.select(F.col("ID").alias("artistid"), "Name")
    return counts.join(names, on="artistid", how="left").select("artistid", "albums", "Name")


def song_catalog_wide(songs: DataFrame, audio: DataFrame, albums: DataFrame,
                      artists: DataFrame) -> DataFrame:
    """Each timed valid song with its album's name and artist and the artist's current name."""
    timed = song_durations(songs, audio, keep_album=True)
    alb = albums.select(F.col("id").alias("albumid"), F.col("name").alias("album_name"), "artistid")
    names = artists.select(F.col("ID").alias("artistid"), F.col("Name").alias("artist_name"))
    return (timed.join(alb, on="albumid", how="left")
            .join(names, on="artistid", how="left")
            .select("id", "time", "albumid", "album_name", "artistid", "artist_name"))


def _orphans(rows: DataFrame, row_id: str, ref: Column, targets: DataFrame,
             kind: str) -> DataFrame:
    r = rows.select(F.col(row_id).alias("row_id"), ref.alias("ref")).where(F.col("ref").isNotNull())
    t = targets.select(F.col(targets.columns[0]).alias("ref")).where(F.col("ref").isNotNull())
    return r.join(t, on="ref", how="left_anti").select(F.lit(kind).alias("kind"), "row_id", "ref")


def orphan_catalog_references(songs: DataFrame, audio: DataFrame, albums: DataFrame,
                              feed: DataFrame) -> DataFrame:
    """References that point at nothing: song to audio, song to album, album to artist."""
    song_audio = _orphans(songs.where(F.col("musicid") > 0), "id", F.col("musicid"),
                          audio.select("id"), "song_audio")
    song_album = _orphans(songs.where(F.col("albumid") > 0), "id", F.col("albumid"),
                          albums.select("id"), "song_album")
    album_artist = _orphans(albums, "id", F.col("artistid"),
                            feed.select(F.col("dataFields.ID").alias("ID")).distinct(),
                            "album_artist")
    return song_audio.unionByName(song_album).unionByName(album_artist)


def album_release_calendar(albums: DataFrame) -> DataFrame:
    """Valid albums and distinct artists released per UTC day."""
    valid = filter_valid(albums, "valid", ["id"], VALID_STATUS)
    day = F.date_from_unix_date(F.floor(F.col("publishtime") / F.lit(MILLIS_PER_DAY)).cast("int"))
    return valid.select(day.alias("day"), "artistid").groupBy("day").agg(
        F.count(F.lit(1)).alias("albums"), F.count_distinct("artistid").alias("artists"))
