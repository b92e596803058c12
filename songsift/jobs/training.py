"""Jobs that build the labelled training table and its per-user and per-query features.

Inputs are the exported line tables (``sample_lines``, ``client_lines``,
``profile_lines``, ``user_tag_lines``, ``song_tag_lines``) and the search log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.jobs.search_log import (DEFAULT_DAYS, DEFAULT_END_DATE, QUERY_ACTION_FEATURES_SQL,
                                      query_action_features)
from songsift.jobs.sqltext import line_fields_sql, quoted_metrics, tag_vectors_sql
from songsift.plans import click_taste, quality, training, users
from songsift.schemas import METRICS, TAG_VOCABULARY
from songsift.sources.sinks import write_csv
from songsift.sources.tables import read_table


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def training_samples(spark: SparkSession, root: str) -> DataFrame:
    """``uid, queryid, label`` of each well-formed sample line."""
    return training.training_samples(_lines(spark, root, "sample_lines")).rows


def user_client_features(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive platform of each client line."""
    return users.user_client_features(_lines(spark, root, "client_lines")).rows


def user_profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Normalised gender code of each profile line."""
    return users.user_profile_features(_lines(spark, root, "profile_lines")).rows


def write_with_quarantine(parsed, output: str, quarantine: str | None) -> None:
    """Write parsed rows as CSV with header and, if asked, the rejected lines."""
    write_csv(parsed.rows, output)
    if quarantine:
        write_csv(parsed.rejects, quarantine)


def write_training_samples(spark: SparkSession, root: str, output: str,
                           quarantine: str | None = None) -> None:
    """Replace ``output`` with the parsed samples; rejected lines go to ``quarantine``."""
    write_with_quarantine(training.training_samples(_lines(spark, root, "sample_lines")),
                          output, quarantine)


def write_user_client_features(spark: SparkSession, root: str, output: str,
                               quarantine: str | None = None) -> None:
    """Replace ``output`` with the platform of each client line."""
    write_with_quarantine(users.user_client_features(_lines(spark, root, "client_lines")),
                          output, quarantine)


def write_user_profile_features(spark: SparkSession, root: str, output: str,
                                quarantine: str | None = None) -> None:
    """Replace ``output`` with the gender code of each profile line."""
    write_with_quarantine(users.user_profile_features(_lines(spark, root, "profile_lines")),
                          output, quarantine)


def samples_with_features(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                          days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """The labelled training table: samples with client, gender and query counters."""
    return training.samples_with_features(
        training_samples(spark, root), user_client_features(spark, root),
        user_profile_features(spark, root),
        query_action_features(spark, root, end_date, days, skip_missing, ordered=False))


def training_table_with_taste(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                              days: int = DEFAULT_DAYS) -> DataFrame:
    """The training table with how well each query's top song fits the user's taste."""
    return training.training_table_with_taste(
        training_samples(spark, root), user_client_features(spark, root), user_profile_features(spark, root),
        query_action_features(spark, root, end_date, days, ordered=False),
        users.taste_directions(_lines(spark, root, "user_tag_lines"), "uid"),
        users.taste_directions(_lines(spark, root, "song_tag_lines"), "song_id"))


def user_taste_from_clicks(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """Taste of sample users without tags, from the songs behind the queries they clicked."""
    return click_taste.user_taste_from_clicks(
        training_samples(spark, root), _lines(spark, root, "user_tag_lines"), _lines(spark, root, "song_tag_lines"),
        query_action_features(spark, root, end_date, days, ordered=False))


def write_user_taste_from_clicks(spark: SparkSession, root: str, output: str, end_date: str = DEFAULT_END_DATE,
                                 days: int = DEFAULT_DAYS) -> None:
    """Replace ``output`` with these tastes as text lines in the layout of ``user_tag_lines``."""
    click_taste.taste_lines(user_taste_from_clicks(spark, root, end_date, days)).write.mode("overwrite").text(output)


def write_samples_with_features(spark: SparkSession, root: str, output: str,
                                end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                                skip_missing: bool = False) -> None:
    """Replace ``output`` with the training table as CSV with header."""
    write_csv(samples_with_features(spark, root, end_date, days, skip_missing), output)


def samples_with_features_from_handoffs(spark: SparkSession, samples_csv: str, clients_csv: str,
                                        profiles_csv: str, query_features_csv: str) -> DataFrame:
    """The training table from CSV outputs written earlier by the separate jobs.

    Every CSV column reads as text; keys stay text (``007`` is not ``7``) and
    the counters are cast back to doubles.
    """
    from songsift.sources.tables import scan_csv
    query = scan_csv(spark, query_features_csv).select(
        F.col("queryid").cast("int").alias("queryid"),
        *[F.col(m).cast("double").alias(m) for m in METRICS])
    return training.samples_with_features(
        scan_csv(spark, samples_csv), scan_csv(spark, clients_csv), scan_csv(spark, profiles_csv), query)


def cohort_user_clients(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive platform of each distinct sample user, ``other`` if unknown."""
    folded = users.user_client_features(_lines(spark, root, "client_lines"), ignore_case=True).rows
    return training.cohort_user_clients(
        training.sample_user_cohort(_lines(spark, root, "sample_lines")), folded)


def write_cohort_user_clients(spark: SparkSession, root: str, output: str,
                              quarantine: str | None = None) -> None:
    """Replace ``output`` with the cohort platforms; malformed client lines go to ``quarantine``."""
    write_csv(cohort_user_clients(spark, root), output)
    if quarantine:
        write_csv(users.client_rows(_lines(spark, root, "client_lines")).rejects, quarantine)


def cohort_user_genders(spark: SparkSession, root: str, keep_keys: bool = False) -> DataFrame:
    """Gender rows of each distinct sample user; a miss yields ``(null, '0')``,
    or ``(uid, '0')`` with ``keep_keys``."""
    return training.cohort_user_genders(
        training.sample_user_cohort(_lines(spark, root, "sample_lines")),
        user_profile_features(spark, root), keep_keys)


def user_tag_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Taste vector of each well-formed user tag line."""
    return users.tag_vectors(_lines(spark, root, "user_tag_lines"), "uid").rows


def song_tag_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Tag vector of each well-formed song tag line, keyed by ``song_id`` text."""
    return users.tag_vectors(_lines(spark, root, "song_tag_lines"), "song_id").rows


def cohort_user_tags(spark: SparkSession, root: str, keep_keys: bool = False) -> DataFrame:
    """Taste vector rows of each distinct sample user; a miss is an all-null row
    (with ``keep_keys``, its uid and null tags)."""
    return training.cohort_user_tags(
        training.sample_user_cohort(_lines(spark, root, "sample_lines")),
        user_tag_vectors(spark, root), keep_keys)


def cohort_query_actions(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                         days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Counters of each distinct sample query id text, zeros when it has none."""
    return training.cohort_query_actions(
        training.sample_query_cohort(_lines(spark, root, "sample_lines")),
        query_action_features(spark, root, end_date, days, skip_missing, ordered=False))


def cohort_query_song_tags(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                           days: int = DEFAULT_DAYS, skip_missing: bool = False) -> DataFrame:
    """Tag vector of the top song of each distinct sample query (nulls on a miss)."""
    return training.cohort_query_song_tags(
        training.sample_query_cohort(_lines(spark, root, "sample_lines")),
        query_action_features(spark, root, end_date, days, skip_missing, ordered=False),
        song_tag_vectors(spark, root))


def write_cohort_user_genders(spark: SparkSession, root: str, output: str) -> None:
    """Replace ``output`` with the cohort genders as CSV with header."""
    write_csv(cohort_user_genders(spark, root), output)


def write_cohort_user_tags(spark: SparkSession, root: str, output: str) -> None:
    """Replace ``output`` with the cohort taste vectors as CSV with header."""
    write_csv(cohort_user_tags(spark, root), output)


def write_cohort_query_actions(spark: SparkSession, root: str, output: str,
                               end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> None:
    """Replace ``output`` with the cohort query counters as CSV with header."""
    write_csv(cohort_query_actions(spark, root, end_date, days), output)


def label_rate_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and positive rate per sample query id text."""
    return training.label_rate_by_query(training_samples(spark, root))


def label_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of the training table per (client, gender)."""
    return training.label_rate_by_segment(samples_with_features(spark, root))


def feature_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many training rows found their user and query features."""
    return training.feature_coverage_report(training_samples(spark, root),
                                            samples_with_features(spark, root))


def sample_queries_missing_features(spark: SparkSession, root: str,
                                    end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
                                    skip_missing: bool = False) -> DataFrame:
    """Sample query id texts with no query features in the window."""
    return training.sample_queries_missing_features(
        training_samples(spark, root),
        query_action_features(spark, root, end_date, days, skip_missing, ordered=False))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Samples and distinct users per raw label text."""
    return training.label_balance(training_samples(spark, root))


def heavy_sample_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` users with most samples."""
    return training.heavy_sample_users(training_samples(spark, root), k)


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the five line tables that its parser rejects, with a reason."""
    return quality.malformed_lines(*[_lines(spark, root, t) for t in (
        "sample_lines", "client_lines", "profile_lines", "user_tag_lines", "song_tag_lines")])


def run_malformed_line_report(spark: SparkSession, root: str, output: str) -> list:
    """Write the rejected lines as a quarantine table and return counts per source and reason."""
    write_csv(malformed_line_report(spark, root), output)
    written = spark.read.option("header", True).csv(output)
    return quality.malformed_counts(written).collect()


# ---------------------------------------------------------------- DuckDB statements

_F = line_fields_sql()
_QAF = QUERY_ACTION_FEATURES_SQL
_M = quoted_metrics()

TRAINING_SAMPLES_SQL = f"""
SELECT a[1] AS uid, a[2] AS queryid, a[4] AS label
FROM (SELECT {_F} AS a FROM sample_lines) WHERE len(a) >= 4
"""

CLIENT_CLASS_SQL = ("coalesce(list_filter(list_transform(string_split({lst}, ','), lambda e: CASE "
          "WHEN starts_with(e, 'iphone') THEN 'iphone' WHEN starts_with(e, 'android') "
          "THEN 'android' END), lambda x: x IS NOT NULL)[1], 'other')")

USER_CLIENT_FEATURES_SQL = f"""
SELECT a[1] AS uid, {CLIENT_CLASS_SQL.format(lst='a[2]')} AS client
FROM (SELECT {_F} AS a FROM client_lines) WHERE len(a) >= 2
"""

USER_PROFILE_FEATURES_SQL = f"""
SELECT a[1] AS uid, CASE WHEN a[3] IN ('0', '1', '2') THEN a[3] ELSE '0' END AS gender
FROM (SELECT {_F} AS a FROM profile_lines) WHERE len(a) >= 3
"""

SAMPLES_WITH_FEATURES_SQL = f"""
WITH s AS ({TRAINING_SAMPLES_SQL}), c AS ({USER_CLIENT_FEATURES_SQL}),
p AS ({USER_PROFILE_FEATURES_SQL}), q AS ({_QAF})
SELECT s.uid, s.queryid, s.label, c.client, p.gender, {quoted_metrics('q.')}
FROM s LEFT JOIN c ON c.uid = s.uid LEFT JOIN p ON p.uid = s.uid
LEFT JOIN q ON CAST(q.queryid AS VARCHAR) = s.queryid
"""

_USER_COHORT = "SELECT DISTINCT split_part(value, chr(9), 1) AS uid FROM sample_lines"

COHORT_USER_CLIENTS_SQL = f"""
WITH k AS ({_USER_COHORT}),
c AS (SELECT a[1] AS uid, {CLIENT_CLASS_SQL.format(lst='lower(a[2])')} AS client
      FROM (SELECT {_F} AS a FROM client_lines) WHERE len(a) >= 2)
SELECT k.uid, coalesce(c.client, 'other') AS client FROM k LEFT JOIN c ON c.uid = k.uid
"""

COHORT_USER_GENDERS_SQL = f"""
WITH k AS ({_USER_COHORT}), p AS ({USER_PROFILE_FEATURES_SQL})
SELECT p.uid, coalesce(p.gender, '0') AS gender FROM k LEFT JOIN p ON p.uid = k.uid
"""

COHORT_QUERY_ACTIONS_SQL = f"""
WITH k AS (SELECT DISTINCT a[2] AS queryid FROM (SELECT {_F} AS a FROM sample_lines)
           WHERE len(a) >= 2),
q AS ({_QAF})
SELECT k.queryid, {quoted_metrics('q.', 'coalesce({c}, 0.0) AS "{m}"')}
FROM k LEFT JOIN q ON CAST(q.queryid AS VARCHAR) = k.queryid
"""

LABEL_RATE_BY_QUERY_SQL = f"""
SELECT queryid, count(*) AS impressions, count(*) FILTER (WHERE label = '1') AS positives,
       count(*) FILTER (WHERE label = '1') / count(*) AS rate
FROM ({TRAINING_SAMPLES_SQL}) GROUP BY queryid
"""

LABEL_RATE_BY_SEGMENT_SQL = f"""
SELECT client, gender, count(*) AS rows, count(*) FILTER (WHERE label = '1') AS positives,
       count(*) FILTER (WHERE label = '1') / count(*) AS rate
FROM ({SAMPLES_WITH_FEATURES_SQL}) GROUP BY client, gender
"""

FEATURE_COVERAGE_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({TRAINING_SAMPLES_SQL})) AS samples, count(*) AS rows,
       count(*) FILTER (WHERE client IS NULL) AS no_client,
       count(*) FILTER (WHERE gender IS NULL) AS no_gender,
       count(*) FILTER (WHERE total IS NULL) AS no_query
FROM ({SAMPLES_WITH_FEATURES_SQL})
"""

SAMPLE_QUERIES_MISSING_FEATURES_SQL = f"""
SELECT queryid, count(*) AS samples FROM ({TRAINING_SAMPLES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({_QAF}) q WHERE CAST(q.queryid AS VARCHAR) = s.queryid)
GROUP BY queryid
"""

LABEL_BALANCE_SQL = f"""
SELECT label, count(*) AS rows, count(DISTINCT uid) AS users
FROM ({TRAINING_SAMPLES_SQL}) GROUP BY label
"""

HEAVY_SAMPLE_USERS_SQL = f"""
SELECT uid, count(*) AS samples, count(*) FILTER (WHERE label = '1') AS positives,
       CAST(row_number() OVER (ORDER BY count(*) DESC, uid) AS INTEGER) AS rank
FROM ({TRAINING_SAMPLES_SQL}) GROUP BY uid ORDER BY samples DESC, uid LIMIT 100
"""

_TAG_REASON = ("CASE WHEN len(a) < 2 THEN 'too_few_fields' WHEN NOT coalesce(list_bool_and("
               "list_transform(list_filter(string_split(a[2], ','), lambda e: e <> ''), lambda e: coalesce("
               "regexp_full_match(string_split(e, ':')[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'),"
               " false))), true) THEN 'bad_score' END")

MALFORMED_LINE_REPORT_SQL = f"""
SELECT 'sample_lines' AS source, value, 'too_few_fields' AS reason
FROM (SELECT value, {_F} AS a FROM sample_lines) WHERE len(a) < 4
UNION ALL
SELECT 'client_lines', value, 'too_few_fields'
FROM (SELECT value, {_F} AS a FROM client_lines) WHERE len(a) < 2
UNION ALL
SELECT 'profile_lines', value, 'too_few_fields'
FROM (SELECT value, {_F} AS a FROM profile_lines) WHERE len(a) < 3
UNION ALL
SELECT 'user_tag_lines', value, r FROM (SELECT value, {_TAG_REASON} AS r
  FROM (SELECT value, {_F} AS a FROM user_tag_lines)) WHERE r IS NOT NULL
UNION ALL
SELECT 'song_tag_lines', value, r FROM (SELECT value, {_TAG_REASON} AS r
  FROM (SELECT value, {_F} AS a FROM song_tag_lines)) WHERE r IS NOT NULL
"""

_TAGS = ", ".join(f't."{t}"' for t in TAG_VOCABULARY)

COHORT_USER_TAGS_SQL = f"""
WITH k AS ({_USER_COHORT}), t AS ({tag_vectors_sql('user_tag_lines', 'uid')})
SELECT t.uid, {_TAGS} FROM k LEFT JOIN t ON t.uid = k.uid
"""

COHORT_QUERY_SONG_TAGS_SQL = f"""
WITH k AS (SELECT DISTINCT a[2] AS queryid FROM (SELECT {_F} AS a FROM sample_lines)
           WHERE len(a) >= 2),
q AS (SELECT CAST(queryid AS VARCHAR) AS queryid, CAST(id AS VARCHAR) AS song FROM ({_QAF})),
t AS ({tag_vectors_sql('song_tag_lines', 'song_id')})
SELECT k.queryid, {_TAGS}
FROM k LEFT JOIN q ON q.queryid = k.queryid LEFT JOIN t ON t.song_id = q.song
"""

_TASTE = "[" + ", ".join(f'"{t}"' for t in TAG_VOCABULARY) + "]"

TRAINING_TABLE_WITH_TASTE_SQL = f"""
WITH s AS ({TRAINING_SAMPLES_SQL}), c AS ({USER_CLIENT_FEATURES_SQL}),
p AS ({USER_PROFILE_FEATURES_SQL}), q AS ({_QAF}),
u AS (SELECT uid, {_TASTE} AS v FROM ({tag_vectors_sql('user_tag_lines', 'uid', number='DOUBLE')})),
t AS (SELECT song_id, {_TASTE} AS v FROM ({tag_vectors_sql('song_tag_lines', 'song_id', number='DOUBLE')}))
SELECT s.uid, s.queryid, s.label, c.client, p.gender, {quoted_metrics('q.')},
       CASE WHEN list_bool_or(list_transform(u.v, lambda x: x <> 0)) AND list_bool_or(list_transform(t.v, lambda x: x <> 0))
            THEN list_cosine_similarity(u.v, t.v) END AS taste_match
FROM s LEFT JOIN c ON c.uid = s.uid LEFT JOIN p ON p.uid = s.uid LEFT JOIN u ON u.uid = s.uid
LEFT JOIN q ON CAST(q.queryid AS VARCHAR) = s.queryid LEFT JOIN t ON t.song_id = CAST(q.id AS VARCHAR)
"""

USER_TASTE_FROM_CLICKS_SQL = f"""
WITH s AS (SELECT a[1] AS uid, a[2] AS queryid FROM (SELECT {line_fields_sql()} AS a FROM sample_lines)
           WHERE len(a) >= 4 AND a[4] = '1'),
u AS ({tag_vectors_sql("user_tag_lines", "uid")}), t AS ({tag_vectors_sql("song_tag_lines", "song", number="DOUBLE")}),
f AS ({QUERY_ACTION_FEATURES_SQL}),
m AS (SELECT s.uid, t.* EXCLUDE (line_no, song) FROM s JOIN f ON CAST(f.queryid AS VARCHAR) = s.queryid
      JOIN t ON t.song = CAST(f.id AS VARCHAR) WHERE s.uid NOT IN (SELECT uid FROM u))
SELECT uid, tag, score FROM (UNPIVOT (SELECT uid, avg(COLUMNS(* EXCLUDE (uid))) FROM m GROUP BY uid)
                             ON COLUMNS(* EXCLUDE (uid)) INTO NAME tag VALUE score) WHERE score > 0
"""
