"""Plans on small hand-built tables that pin their edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from songsift.plans import catalog, log_reports, query_features, training, users
from songsift.schemas import ACTION_LOG_SCHEMA, ARTIST_FEED_SCHEMA, METRICS
from songsift.sources.days import MissingDaysError, scan_leading_days, scan_trailing_days


def _log(spark, rows):
    """Action-log rows (dt, q, id, total); other counters are 0 (made up for the test)."""
    out = []
    for day, q, item, total in rows:
        d = dt.date.fromisoformat(day)
        counters = Row(**{m: (total if m == "total" else 0.0) for m in METRICS})
        out.append((d, item, q, counters, dt.datetime(d.year, d.month, d.day, 12)))
    return spark.createDataFrame(out, ACTION_LOG_SCHEMA)


def test_query_action_features_fixture(spark):
    logs = _log(spark, [
        ("2024-03-01", "hello", 1, 10.0), ("2024-02-29", "hello", 1, None),
        ("2024-03-01", "hello", 2, 6.0), ("2024-03-01", "HELLO", 3, 4.0),
        ("2024-02-28", "hello", 4, 99.0), ("2024-03-01", "yemdoa", 5, 2.0),
        ("2024-03-01", "fvpjup", 6, 3.0), ("2024-03-01", "ab", 8, 1.0),
        ("2024-03-01", "ab", 7, 1.0),
    ])
    window = query_features.window_logs(logs, "2024-03-01", 2)
    got = [(r.id, r.q, r.total, r.rank, r.rank_by_queryid)
           for r in query_features.query_action_features(window).collect()]
    assert got == [(2, "hello", 6.0, 1, 1), (6, "fvpjup", 3.0, 1, 1), (7, "ab", 1.0, 1, 1)]


def test_query_features_null_text_and_item(spark):
    logs = _log(spark, [("2024-03-01", None, None, 5.0), ("2024-03-01", None, 3, 1.0),
                        ("2024-03-01", "x", None, 2.0), ("2024-03-01", "x", None, 4.0)])
    rows = query_features.query_action_features(logs).collect()
    got = {(r.q, r.id, r.total, r.queryid) for r in rows}
    assert got == {(None, None, 5.0, None), ("x", None, 3.0, 120)}


def test_day_scans(spark):
    logs = _log(spark, [("2024-02-27", "a", 1, 1.0), ("2024-02-28", "a", 1, 1.0),
                        ("2024-02-29", "a", 1, 1.0), ("2024-03-01", "a", 1, 1.0)])
    assert {r.dt.isoformat() for r in scan_trailing_days(logs, "2024-02-29", 2).collect()} == \
        {"2024-02-28", "2024-02-29"}
    assert {r.dt.isoformat() for r in scan_leading_days(logs, "2024-02-29", 2).collect()} == \
        {"2024-02-29", "2024-03-01"}
    with pytest.raises(MissingDaysError):
        scan_trailing_days(logs, "2024-03-02", 2)
    assert scan_trailing_days(logs, "2024-03-02", 2, skip_missing=True).count() == 1
    with pytest.raises(ValueError):
        scan_trailing_days(logs, "2024-03-01", 0)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_training_samples_fields(spark):
    parsed = training.training_samples(_lines(spark, [
        "u1\t97\tx\t1\textra", "u1\t\tx\t1", "u1\t97\tx\t", "u1\t97", "u2\t5\tc\t1\r",
    ]))
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [
        ("u1", "", "1"), ("u1", "97", "1"), ("u2", "5", "1\r")]
    assert sorted(r.value for r in parsed.rejects.collect()) == ["u1\t97", "u1\t97\tx\t"]


def test_profile_gender_codes(spark):
    rows = users.user_profile_features(_lines(spark, [
        "a\tx\t1\tc", "b\tx\t2", "c\tx\t3", "d\tx\t01", "e\tx\t\tz", "f\tx",
    ])).rows.collect()
    assert sorted(tuple(r) for r in rows) == [("a", "1"), ("b", "2"), ("c", "0"), ("d", "0"), ("e", "0")]


def test_cohort_misses(spark):
    samples = _lines(spark, ["u9\t5\tc\t1", "u1\t5\tc\t0", "u1\t6\tc\t1"])
    clients = users.user_client_features(_lines(spark, ["u1\tiPhone:1", "u1\tpc:1"]),
                                         ignore_case=True).rows
    cohort = training.sample_user_cohort(samples)
    got = sorted(tuple(r) for r in training.cohort_user_clients(cohort, clients).collect())
    assert got == [("u1", "iphone"), ("u1", "other"), ("u9", "other")]
    profiles = users.user_profile_features(_lines(spark, ["u1\tx\t2"])).rows
    got = sorted(training.cohort_user_genders(cohort, profiles).collect(), key=str)
    assert sorted(tuple(r) for r in got if r.uid) == [("u1", "2")]
    assert [tuple(r) for r in got if r.uid is None] == [(None, "0")]


def test_samples_with_features_text_keys_and_repeats(spark):
    samples = training.training_samples(_lines(spark, ["007\t97\tc\t1", "7\t98\tc\t0"])).rows
    clients = users.user_client_features(_lines(spark, ["7\tandroid:1", "7\tiphone:1"])).rows
    profiles = users.user_profile_features(_lines(spark, ["8\tx\t1"])).rows
    qf = spark.createDataFrame([(1, "a", *[1.0] * 8, 97, 1, 1)],
                               "id bigint, q string, " + ", ".join(f"`{m}` double" for m in METRICS)
                               + ", queryid int, rank int, rank_by_queryid int")
    out = training.samples_with_features(samples, clients, profiles, qf).collect()
    by_uid = {}
    for r in out:
        by_uid.setdefault(r.uid, []).append(r)
    assert len(by_uid["007"]) == 1 and by_uid["007"][0].client is None
    assert by_uid["007"][0].total == 1.0
    assert len(by_uid["7"]) == 2 and all(r.total is None for r in by_uid["7"])


def test_recent_albums_bounds(spark):
    now = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    lo = int(dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = int(now.timestamp() * 1000)
    rows = [(i, 1, "n", "a", "a", 1, 0, 99, t) for i, t in
            enumerate([lo - 1, lo, hi, hi + 1], start=1)] + [(-5, 1, "n", "a", "a", 1, 0, 99, lo),
                                                              (9, 1, "n", "a", "a", 1, 0, None, lo)]
    albums = spark.createDataFrame(
        rows, "id bigint, artistid bigint, name string, artistname string, artists string, "
              "score bigint, fee bigint, valid int, publishtime bigint")
    assert sorted(r.id for r in catalog.recent_albums(albums, now, 1).collect()) == [2, 3]
    assert sorted(r.id for r in catalog.recent_albums(albums, now, 2).collect()) == [1, 2, 3]


def _feed(spark, rows):
    """Artist feed records (made up for the test): (op, minute, ID, Name, Valid)."""
    return spark.createDataFrame(
        [(op, dt.datetime(2024, 1, 1, 0, m), Row(ID=i, Name=n, AliasKeyword="x, y ,,x", Valid=v))
         for op, m, i, n, v in rows], ARTIST_FEED_SCHEMA)


def test_artist_feed_filter_and_replay(spark):
    feed = _feed(spark, [("ADD", 1, 1, "a", 99), ("ADD", 1, 1, "a", 99), ("DELETE", 2, 1, "a", 99),
                         ("add", 3, 1, "a", 99), ("ADD", 1, 2, "b", 99), ("UPDATE", 2, 2, "c", 99),
                         ("ADD", 2, 3, "d", 99), ("DELETE", 2, 3, "d", 99), ("ADD", 1, 4, "e", 0)])
    assert catalog.artist_aliases(feed).where(F.col("ID") == 1).count() == 2
    current = {r.ID: r.Name for r in catalog.current_artists(feed).collect()}
    assert current == {2: "c"}
    twice = catalog.current_artists(feed.unionByName(feed)).collect()
    assert {r.ID: r.Name for r in twice} == current
    index = sorted(tuple(r) for r in catalog.artist_alias_index(catalog.current_artists(feed)).collect())
    assert index == [(2, "c", True), (2, "x", False), (2, "y", False)]


def test_log_reports_repeats_and_lateness(spark):
    logs = _log(spark, [("2024-03-01", "a", 1, 1.0), ("2024-03-01", "a", 1, 1.0),
                        ("2024-03-01", "A", 2, 1.0)])
    late = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 1, "a", Row(**{m: 0.0 for m in METRICS}),
          dt.datetime(2024, 3, 4, 1))], ACTION_LOG_SCHEMA)
    logs = logs.unionByName(late)
    rep = log_reports.log_repeat_report(logs).first()
    assert (rep.rows, rep.distinct_rows, rep.repeated, rep.extra_copies) == (4, 3, 1, 1)
    lat = log_reports.late_arrival_report(logs).first()
    assert (lat.rows, lat.late_rows, lat.max_lag_days) == (4, 1, 3)
    vol = log_reports.daily_query_volume(logs).collect()
    assert [(r.rows, r.texts) for r in vol] == [(3, 2)]


def test_user_top_tags_order_and_ties(spark):
    lines = _lines(spark, ["u\t民谣_7:0.5,摇滚_7:0.5,ACG_8:0.9,说唱_7:0.1,古风_7:0",
                           "v\t", "w\tnope:x"])
    got = [tuple(r) for r in users.user_top_tags(lines).orderBy("uid", "rank").collect()]
    assert [(u, k, t) for u, k, t, _ in got] == [("u", 1, "ACG_8"), ("u", 2, "摇滚_7"), ("u", 3, "民谣_7")]


def test_recent_albums_calendar_days_across_daylight_saving(spark):
    from zoneinfo import ZoneInfo
    from songsift.operators.relational import recent_bounds_ms
    now = dt.datetime(2024, 3, 11, 12, tzinfo=ZoneInfo("America/New_York"))
    lo, hi = recent_bounds_ms(now, 1, "America/New_York")
    assert lo == int(dt.datetime(2024, 3, 10, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert hi == int(dt.datetime(2024, 3, 11, 16, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(1, lo - 1), (2, lo), (3, hi), (4, hi + 1)]
    albums = spark.createDataFrame(
        [(i, 1, "n", "a", "a", 1, 0, 99, t) for i, t in rows],
        "id bigint, artistid bigint, name string, artistname string, artists string, "
        "score bigint, fee bigint, valid int, publishtime bigint")
    got = catalog.recent_albums(albums, now, 1, "America/New_York").collect()
    assert sorted(r.id for r in got) == [2, 3]
    utc = catalog.recent_albums(albums, now, 1, "UTC").collect()
    assert sorted(r.id for r in utc) == [1, 2, 3]


def test_cohort_keep_keys(spark):
    samples = _lines(spark, ["u9\t5\tc\t1", "u1\t5\tc\t0"])
    cohort = training.sample_user_cohort(samples)
    profiles = users.user_profile_features(_lines(spark, ["u1\tx\t2"])).rows
    kept = sorted(tuple(r) for r in training.cohort_user_genders(cohort, profiles, keep_keys=True).collect())
    assert kept == [("u1", "2"), ("u9", "0")]
    tags = users.tag_vectors(_lines(spark, ["u1\t摇滚_7:0.5"])).rows
    rows = {r.uid: r["摇滚_7"] for r in training.cohort_user_tags(cohort, tags, keep_keys=True).collect()}
    assert rows == {"u1": 0.5, "u9": None}


def test_taste_match_with_repeated_and_missing_keys(spark):
    """Made-up rows: repeated tag lines multiply rows, and null or unknown keys keep the sample."""
    samples = spark.createDataFrame([("u1", "97", "1"), ("u1", "97", "1"), (None, "97", "0"), ("u1", None, "0"),
                                     ("u1", "98", "0"), ("u1", "097", "0"), ("u2", "97", "")],
                                    "uid string, queryid string, label string")
    clients = spark.createDataFrame([("u1", "iphone"), (None, "other")], "uid string, client string")
    profiles = spark.createDataFrame([("u1", "2"), (None, "1")], "uid string, gender string")
    queries = spark.createDataFrame([(97, 10), (98, None), (None, 10)], "queryid int, id bigint").select("*", *[F.lit(1.0).alias(m) for m in METRICS])
    user_taste = spark.createDataFrame([("u1", [1.0, 0.0]), ("u1", [0.0, 1.0]), ("u2", None), (None, [1.0, 0.0])],
                                       "uid string, direction array<double>")
    song_taste = spark.createDataFrame([("10", [0.6, 0.8]), ("10", [1.0, 0.0]), (None, [1.0, 0.0])],
                                       "song_id string, direction array<double>")
    table = training.training_table_with_taste(samples, clients, profiles, queries, user_taste, song_taste)
    got = sorted(((r.uid, r.queryid, r.label, r.client, r.total, r.taste_match) for r in table.collect()), key=str)
    want = [("u1", "97", "1", "iphone", 1.0, match) for match in (0.6, 0.8, 1.0, 0.0)] * 2
    want += [(None, "97", "0", None, 1.0, None)] * 2 + [("u2", "97", "", None, 1.0, None)] * 2
    want += [("u1", None, "0", "iphone", None, None)] * 2 + [("u1", "98", "0", "iphone", 1.0, None)] * 2
    want += [("u1", "097", "0", "iphone", None, None)] * 2
    assert got == sorted(want, key=str)
