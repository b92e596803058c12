"""Charts, artist history and search suggestions over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songsift.jobs import catalog
from songsift.jobs.sqltext import duckdb_query_id
from songsift.plans import artist_names, baskets, charts, spelling
from songsift.session import scratch_path
from songsift.sources.sinks import write_parquet
from songsift.sources.tables import read_action_log, read_artist_feed, read_table


def weekly_artist_chart(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chart of artists with the rank of the week before."""
    return charts.weekly_artist_chart(read_action_log(spark, root), read_table(spark, root, "song"),
                                      read_table(spark, root, "album"), catalog.artist_alias_upsert(spark, root))


def artist_alias_history(spark: SparkSession, root: str) -> DataFrame:
    """What each artist was called, and when."""
    return charts.artist_alias_history(read_artist_feed(spark, root))


def query_completions(spark: SparkSession, root: str, typed: int = 10, k: int = 10) -> DataFrame:
    """Suggestions for what a user has typed so far."""
    return charts.query_completions(read_action_log(spark, root), typed, k)


def query_spelling_corrections(spark: SparkSession, root: str, factor: float = 2) -> DataFrame:
    """The more common text that was probably meant by a text that looks misspelt.

    The different texts are written once below the shared checkpoint folder, as the search reads them several times.
    """
    path = scratch_path(spark, "searched-texts")
    write_parquet(charts.searched_texts(read_action_log(spark, root)), path)
    return spelling.spelling_corrections(spark.read.parquet(path), factor)


def songs_chosen_together(spark: SparkSession, root: str, one_in: int = 500) -> DataFrame:
    """Sets of songs often chosen after the same query on the same day."""
    return baskets.songs_chosen_together(read_action_log(spark, root), one_in)


def action_log_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Every log record with its artist and what that artist was called then."""
    return artist_names.log_artist_names(read_action_log(spark, root), read_table(spark, root, "song"),
                                         read_table(spark, root, "album"), artist_alias_history(spark, root))


ARTIST_ALIAS_HISTORY_SQL = """
WITH r AS (SELECT dataFields.ID AS ID, ts, op, dataFields.Name AS Name, dataFields.AliasKeyword AS AliasKeyword,
             dataFields.Valid AS Valid FROM artist_feed WHERE dataFields.ID IS NOT NULL AND op IN ('ADD', 'UPDATE', 'DELETE')),
u AS (SELECT *, coalesce(op != 'DELETE' AND Valid = 99, false) AS known FROM r QUALIFY row_number() OVER (PARTITION BY ID, ts
        ORDER BY op = 'DELETE' DESC, op = 'UPDATE' DESC, Name DESC NULLS LAST, AliasKeyword DESC NULLS LAST, Valid DESC NULLS LAST) = 1),
c AS (SELECT *, lag(known) OVER w IS NOT DISTINCT FROM known AND (NOT known OR (lag(Name) OVER w IS NOT DISTINCT FROM Name
        AND lag(AliasKeyword) OVER w IS NOT DISTINCT FROM AliasKeyword)) AS same FROM u WINDOW w AS (PARTITION BY ID ORDER BY ts)),
s AS (SELECT *, lead(ts) OVER (PARTITION BY ID ORDER BY ts) AS valid_to FROM c WHERE NOT same)
SELECT ID, Name, AliasKeyword, ts AS valid_from, valid_to FROM s WHERE known
"""

ACTION_LOG_ARTIST_NAMES_SQL = f"""
WITH h AS ({ARTIST_ALIAS_HISTORY_SQL}),
l AS (SELECT dt, l.id, q, arrived_at, a.artistid,
             least(arrived_at, CAST(dt + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND) AS moment
      FROM action_log l LEFT JOIN song s ON s.id = l.id LEFT JOIN album a ON a.id = s.albumid)
SELECT l.dt, l.id, l.q, l.arrived_at, l.artistid, h.Name AS name
FROM l LEFT JOIN h ON h.ID = l.artistid AND h.valid_from <= l.moment AND (h.valid_to IS NULL OR h.valid_to > l.moment)
"""

WEEKLY_ARTIST_CHART_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM action_log),
t AS (SELECT CAST(date_trunc('week', l.dt) AS DATE) AS week, a.artistid, sum(coalesce(l.anttypes.total, 0)) AS actions,
             count(DISTINCT {duckdb_query_id("l.q")}) AS queries
      FROM l JOIN song s ON s.id = l.id JOIN album a ON a.id = s.albumid WHERE a.artistid IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY actions DESC, artistid) AS INTEGER) AS rank FROM t)
SELECT r.week, r.artistid, n.Name AS name, r.actions, r.queries, r.rank, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.artistid = r.artistid AND p.week = r.week - 7
LEFT JOIN ({catalog.ARTIST_ALIAS_UPSERT_SQL}) n ON n.ID = r.artistid
"""

QUERY_COMPLETIONS_SQL = """
WITH t AS (SELECT trim(regexp_replace(lower(q), ' +', ' ', 'g'), ' ') AS text, count(*) AS rows
           FROM (SELECT DISTINCT * FROM action_log WHERE q IS NOT NULL) GROUP BY 1 HAVING text != ''),
p AS (SELECT substring(text, 1, CAST(n AS INTEGER)) AS prefix, text, rows FROM t, range(1, 11) x(n) WHERE n <= length(text)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY prefix ORDER BY rows DESC, text) AS INTEGER) AS rank FROM p)
SELECT prefix, text, rows, rank FROM r WHERE rank <= 10
"""
