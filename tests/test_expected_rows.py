"""Reports and catalogue tables against rows worked out by hand from made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from conftest import rows_of
from songsift.plans import catalog, log_reports, quality, query_features, training, users
from songsift.schemas import ACTION_LOG_SCHEMA, ARTIST_FEED_SCHEMA, METRICS

DAY = dt.date(2024, 3, 8)


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def log(spark, *records):
    """Records of (days before DAY, q, id, total); each arrives on its own day."""
    return spark.createDataFrame([
        (DAY - dt.timedelta(days=ago), item, q, Row(**{m: total if m == "total" else 0.0 for m in METRICS}),
         dt.datetime(2024, 3, 8, 12, 0, i) - dt.timedelta(days=ago))
        for i, (ago, q, item, total) in enumerate(records)], ACTION_LOG_SCHEMA)


def same(df, *expected):
    assert sorted(rows_of(df), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def samples(spark):
    return training.training_samples(lines(
        spark, "u1\t97\tc\t1", "u1\t97\tc\t0", "u2\t97\tc\t1", "u2\t98\tc\t0", "u3\t98\tc\tx", "broken")).rows


@pytest.fixture(scope="module")
def features(spark):
    return query_features.query_action_features(log(spark, (0, "a", 7, 4.0)), ordered=False)


def test_sample_reports(samples, features):
    same(training.label_rate_by_query(samples), ("97", 3, 2, round(2 / 3, 9)), ("98", 2, 0, 0.0))
    same(training.label_balance(samples), ("1", 2, 2), ("0", 2, 2), ("x", 1, 1))
    same(training.heavy_sample_users(samples, 2), ("u1", 2, 1, 1), ("u2", 2, 1, 2))
    same(training.sample_queries_missing_features(samples, features), ("98", 2))


def test_training_table_reports(spark, samples, features):
    clients = users.user_client_features(lines(spark, "u1\tiphone:1", "u2\tandroid:1")).rows
    profiles = users.user_profile_features(lines(spark, "u1\tx\t2")).rows
    table = training.samples_with_features(samples, clients, profiles, features)
    same(training.label_rate_by_segment(table), ("iphone", "2", 2, 1, 0.5), ("android", None, 2, 1, 0.5),
         (None, None, 1, 0, 0.0))
    same(training.feature_coverage_report(samples, table), (5, 5, 1, 3, 2))


def test_cohort_query_actions(spark, features):
    cohort = training.sample_query_cohort(lines(spark, "u\t97", "v\t97\tc\t1", "w\t097\tc\t1", "x"))
    same(training.cohort_query_actions(cohort, features), ("97", 4.0, *[0.0] * 7), ("097", *[0.0] * 8))


def test_user_line_reports(spark):
    clients = lines(spark, "u1\tiPhone:1", "u1\tandroid:1", "u2\tandroid:2", "u3")
    same(users.client_case_disagreement(clients), ("u1", "other", "iphone"))
    same(users.user_client_conflicts(clients), ("u1", 2, ("android", "iphone")))
    profiles = lines(spark, "u1\tx\t1", "u1\tx\t1", "u2\tx\tm", "u3\tx")
    same(users.profile_gender_distribution(profiles), ("1", "1", 2, 1), ("m", "0", 1, 1))


def test_malformed_lines(spark):
    got = quality.malformed_lines(
        lines(spark, "u\t1\tc\t1", "u\t1\tc"), lines(spark, "u"), lines(spark, "u\tx\t1"),
        lines(spark, "u\tACG_8:0.5\r", "u\tACG_8:.5,"), lines(spark, "7\tACG_8", "7"))
    same(got, ("sample_lines", "u\t1\tc", "too_few_fields"), ("client_lines", "u", "too_few_fields"),
         ("user_tag_lines", "u\tACG_8:0.5\r", "bad_score"), ("song_tag_lines", "7\tACG_8", "bad_score"),
         ("song_tag_lines", "7", "too_few_fields"))


def test_query_reports(spark):
    """``yemdoa`` and ``fvpjup`` differ but share a query id."""
    logs = log(spark, (0, "a", 1, 1.0), (0, "A", 2, 1.0), (0, "a", 3, 5.0), (3, "a", 1, 1.0), (0, "b", 1, 2.0),
               (1, "yemdoa", 1, 1.0), (1, "fvpjup", 1, 1.0), (1, None, 1, 1.0))
    shared = log_reports.query_id_collisions(logs).collect()
    assert {(r.q_lower, r.n_texts) for r in shared} == {("yemdoa", 2), ("fvpjup", 2)} and len({r.queryid for r in shared}) == 1
    clash = shared[0].queryid
    same(log_reports.query_first_last_seen(logs), (97, DAY - dt.timedelta(days=3), DAY, 2), (98, DAY, DAY, 1),
         (clash, DAY - dt.timedelta(days=1), DAY - dt.timedelta(days=1), 1))
    same(log_reports.query_text_variants(logs), ("a", 97, 3, 2), ("A", 97, 1, 2), ("b", 98, 1, 1),
         ("yemdoa", clash, 1, 2), ("fvpjup", clash, 1, 2))
    same(log_reports.trending_queries(log_reports.daily_query_volume(logs), DAY, 5, 1),
         (98, 1, 0.0, 2.0, 2), (97, 3, round(1 / 7, 9), 3.5, 1))
    same(query_features.query_top_items(query_features.query_item_means(logs), 2),
         (97, 3, 5.0, 1), (97, 1, 1.0, 2), (98, 1, 2.0, 1), (clash, 1, 1.0, 1))


def test_query_feature_drift(spark, features):
    before = query_features.query_action_features(log(spark, (7, "a", 7, 1.0), (7, "b", 7, 3.0)), ordered=False)
    same(query_features.query_feature_drift(features, before), (97, 4.0, 1.0, 3.0), (98, None, 3.0, None))


@pytest.fixture(scope="module")
def shop(spark):
    """Songs, audio files, albums and artist feed, with a reference of each kind that points nowhere."""
    songs = spark.createDataFrame([(1, 5, 10, 99), (2, 6, 10, 99), (3, 5, 11, 0), (4, 5, 0, 99), (5, 9, 12, 99), (6, 7, 13, 99)],
                                  "id long, musicid long, albumid long, valid int")
    audio = spark.createDataFrame([(5, 200), (6, 100), (7, None)], "id long, time long")
    noon = int(dt.datetime(2024, 3, 8, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    albums = spark.createDataFrame(
        [(i, artist, f"album {i}", "x", "x", 0, 0, valid, noon + later * 43_200_000) for i, artist, valid, later in
         [(10, 1, 99, 0), (11, 1, 99, 0), (12, 2, 99, 1), (14, 3, 0, 0)]],
        "id long, artistid long, name string, artistname string, artists string, score long, fee long, valid int, publishtime long")
    feed = spark.createDataFrame([
        ("ADD", dt.datetime(2024, 1, 1), Row(ID=1, Name="old", AliasKeyword=None, Valid=99)),
        ("UPDATE", dt.datetime(2024, 1, 2), Row(ID=1, Name="new", AliasKeyword=None, Valid=99)),
        ("DELETE", dt.datetime(2024, 1, 2), Row(ID=2, Name="gone", AliasKeyword=None, Valid=99))], ARTIST_FEED_SCHEMA)
    return songs, audio, albums, feed


def test_catalogue(shop):
    songs, audio, albums, feed = shop
    artists = catalog.current_artists(feed)
    same(catalog.song_durations(songs, audio), (1, 200), (2, 100), (6, None))
    same(catalog.album_total_duration(songs, audio), (10, 2, 300), (13, 1, None))
    same(catalog.song_catalog_wide(songs, audio, albums, artists), (1, 200, 10, "album 10", 1, "new"),
         (2, 100, 10, "album 10", 1, "new"), (6, None, 13, None, None, None))
    same(catalog.orphan_catalog_references(songs, audio, albums, feed), ("song_audio", 5, 9), ("song_album", 6, 13),
         ("album_artist", 14, 3))
    same(catalog.album_release_calendar(albums), (dt.date(2024, 3, 8), 2, 1), (dt.date(2024, 3, 9), 1, 1))
    recent = catalog.recent_albums(albums, dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc), 7)
    same(catalog.artist_recent_album_counts(recent, artists), (1, 2, "new"), (2, 1, None))
