"""Catalogue jobs over ``album``, ``artist_feed``, ``song`` and ``audio``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from songsift.plans import catalog
from songsift.sources.sinks import write_json
from songsift.sources.tables import read_artist_feed, read_table

DEFAULT_NOW = "2024-03-31T12:00:00+00:00"


def _now(now: str | _dt.datetime) -> _dt.datetime:
    value = now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))
    if value.tzinfo is None:
        raise ValueError("now must carry a time zone")
    return value


def recent_albums(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                  recent_days: int = 30, zone: str = "UTC") -> DataFrame:
    """Valid albums released from local midnight ``recent_days`` days ago up to ``now``."""
    return catalog.recent_albums(read_table(spark, root, "album"), _now(now), recent_days, zone)


def write_recent_albums(spark: SparkSession, root: str, output: str, now: str = DEFAULT_NOW,
                        recent_days: int = 30, zone: str = "UTC") -> None:
    """Replace ``output`` with the recent albums as JSON lines in one file."""
    write_json(recent_albums(spark, root, now, recent_days, zone), output, max_files=1)


def artist_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Name and aliases of every valid ADD record of the artist feed."""
    return catalog.artist_aliases(read_artist_feed(spark, root))


def write_artist_aliases(spark: SparkSession, root: str, output: str) -> None:
    """Replace ``output`` with the alias records as JSON lines in one file."""
    write_json(artist_aliases(spark, root), output, max_files=1)


def song_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration of each valid song with an audio file."""
    return catalog.song_durations(read_table(spark, root, "song"), read_table(spark, root, "audio"))


def write_song_durations(spark: SparkSession, root: str, output: str) -> None:
    """Replace ``output`` with the song durations as JSON lines in at most 32 files."""
    write_json(song_durations(spark, root), output, max_files=32)


def artist_alias_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current artist table: the change feed replayed as upserts and deletes."""
    return catalog.current_artists(read_artist_feed(spark, root))


def run_artist_alias_upsert(spark: SparkSession, root: str, table: str) -> int:
    """Merge the feed into the persistent alias table at ``table`` (keyed by ID);
    returns the version written.  Merging the same records again changes nothing."""
    from songsift.streaming.artists import upsert_feed
    return upsert_feed(spark, table, read_artist_feed(spark, root))


def artist_alias_index(spark: SparkSession, root: str) -> DataFrame:
    """One searchable alias per row for each current artist."""
    return catalog.artist_alias_index(artist_alias_upsert(spark, root))


def album_total_duration(spark: SparkSession, root: str) -> DataFrame:
    """Timed valid songs and total duration per album."""
    return catalog.album_total_duration(read_table(spark, root, "song"),
                                        read_table(spark, root, "audio"))


def song_catalog_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each timed valid song with its album and current artist."""
    return catalog.song_catalog_wide(
        read_table(spark, root, "song"), read_table(spark, root, "audio"),
        read_table(spark, root, "album"), artist_alias_upsert(spark, root))


def artist_recent_album_counts(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                               recent_days: int = 30, zone: str = "UTC") -> DataFrame:
    """Recent valid albums per artist with the artist's current name."""
    return catalog.artist_recent_album_counts(
        recent_albums(spark, root, now, recent_days, zone), artist_alias_upsert(spark, root))


def orphan_catalog_references(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue references that point at nothing."""
    return catalog.orphan_catalog_references(
        read_table(spark, root, "song"), read_table(spark, root, "audio"),
        read_table(spark, root, "album"), read_artist_feed(spark, root))


def album_release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Valid albums and artists released per UTC day."""
    return catalog.album_release_calendar(read_table(spark, root, "album"))


# ---------------------------------------------------------------- DuckDB statements

RECENT_ALBUMS_SQL = """
SELECT id, artistid, name, artistname, artists, score, fee FROM album
WHERE id > 0 AND valid = 99
  AND publishtime BETWEEN epoch_ms(TIMESTAMP '2024-03-01 00:00:00')
                      AND epoch_ms(TIMESTAMP '2024-03-31 12:00:00')
"""

ARTIST_ALIASES_SQL = """
SELECT dataFields.ID AS ID, dataFields.Name AS Name, dataFields.AliasKeyword AS AliasKeyword
FROM artist_feed WHERE op = 'ADD' AND dataFields.Valid = 99
"""

SONG_DURATIONS_SQL = """
SELECT s.id, a.time FROM song s JOIN audio a ON a.id = s.musicid
WHERE s.valid = 99 AND s.albumid > 0 AND s.id > 0
"""

ARTIST_ALIAS_UPSERT_SQL = """
WITH r AS (
  SELECT DISTINCT dataFields.ID AS ID, op, ts, dataFields.Name AS Name,
         dataFields.AliasKeyword AS AliasKeyword, dataFields.Valid AS Valid
  FROM artist_feed WHERE dataFields.ID IS NOT NULL AND op IN ('ADD', 'UPDATE', 'DELETE')),
o AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY ts DESC,
        CASE op WHEN 'DELETE' THEN 3 WHEN 'UPDATE' THEN 2 ELSE 1 END DESC,
        Name NULLS LAST, AliasKeyword NULLS LAST, Valid NULLS LAST) AS rn FROM r)
SELECT ID, Name, AliasKeyword, ts FROM o
WHERE rn = 1 AND op IN ('ADD', 'UPDATE') AND Valid = 99
"""

ARTIST_ALIAS_INDEX_SQL = f"""
WITH a AS ({ARTIST_ALIAS_UPSERT_SQL}),
p AS (SELECT ID, Name AS alias, true AS is_name FROM a WHERE Name IS NOT NULL
      UNION ALL
      SELECT ID, trim(unnest(string_split(AliasKeyword, ','))), false FROM a
      WHERE AliasKeyword IS NOT NULL)
SELECT ID, alias, bool_or(is_name) AS is_name FROM p WHERE alias <> '' GROUP BY ID, alias
"""

ALBUM_TOTAL_DURATION_SQL = """
SELECT s.albumid, count(*) AS songs, sum(a.time)::BIGINT AS total_time
FROM song s JOIN audio a ON a.id = s.musicid
WHERE s.valid = 99 AND s.albumid > 0 AND s.id > 0 GROUP BY s.albumid
"""

SONG_CATALOG_WIDE_SQL = f"""
WITH d AS (SELECT s.id, a.time, s.albumid FROM song s JOIN audio a ON a.id = s.musicid
           WHERE s.valid = 99 AND s.albumid > 0 AND s.id > 0),
ar AS ({ARTIST_ALIAS_UPSERT_SQL})
SELECT d.id, d.time, d.albumid, al.name AS album_name, al.artistid, ar.Name AS artist_name
FROM d LEFT JOIN album al ON al.id = d.albumid LEFT JOIN ar ON ar.ID = al.artistid
"""

ARTIST_RECENT_ALBUM_COUNTS_SQL = f"""
WITH r AS ({RECENT_ALBUMS_SQL}), ar AS ({ARTIST_ALIAS_UPSERT_SQL})
SELECT r.artistid, count(*) AS albums, any_value(ar.Name) AS Name
FROM r LEFT JOIN ar ON ar.ID = r.artistid WHERE r.artistid IS NOT NULL GROUP BY r.artistid
"""

ORPHAN_CATALOG_REFERENCES_SQL = """
SELECT 'song_audio' AS kind, id AS row_id, musicid AS ref FROM song
WHERE musicid > 0 AND musicid NOT IN (SELECT id FROM audio)
UNION ALL
SELECT 'song_album', id, albumid FROM song
WHERE albumid > 0 AND albumid NOT IN (SELECT id FROM album)
UNION ALL
SELECT 'album_artist', id, artistid FROM album
WHERE artistid IS NOT NULL AND artistid NOT IN
      (SELECT dataFields.ID FROM artist_feed WHERE dataFields.ID IS NOT NULL)
"""

ALBUM_RELEASE_CALENDAR_SQL = """
SELECT CAST(to_timestamp(floor(publishtime / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS albums, count(DISTINCT artistid) AS artists
FROM album WHERE id > 0 AND valid = 99 GROUP BY ALL
"""
