"""Demand forecasts, and taste vectors learned from clicks."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from conftest import assert_same_rows, data_root, duck, rows_of
from songsift.jobs import forecast, training
from songsift.plans import click_taste, users
from songsift.plans import forecast as forecasts
from songsift.sources.tables import read_table

LAST = dt.date(2024, 3, 24)


def test_forecast_is_a_median_of_past_days(spark):
    rows = {q: [(q * day) % 11 for day in range(60)] for q in (1, 2, 3)}
    volume = spark.createDataFrame([(LAST - dt.timedelta(days=day), q, n) for q, past in rows.items() for day, n in enumerate(past) if n]
                                   + [(LAST - dt.timedelta(days=900), 4, 7)], "dt date, queryid int, rows bigint")
    model = spark.createDataFrame([(0, 14)], "level int, look_back int")
    for learned, back in ((None, 7), (model, 14)):
        got = {(r.dt, r.queryid): r.forecast for r in forecasts.forecast_demand(volume, LAST, 3, learned).collect()}
        assert got == {(LAST + dt.timedelta(days=ahead), q): statistics.median(rows.get(q, [0])[:back]) for q in (1, 2, 3, 4) for ahead in (1, 2, 3)}


def test_forecast_beats_the_plain_one_and_reads_no_later_day(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    error = forecast.run_query_demand_forecast(spark, root, f"{scratch_dir}/forecast", f"{scratch_dir}/model")
    assert 0 < error["error"] <= error["plain_error"]
    assert spark.read.parquet(f"{scratch_dir}/model").columns == ["level", "look_back", "error", "plain_error"]
    logs = read_table(spark, root, "action_log")
    logs.where(logs.dt <= LAST).write.parquet(f"{scratch_dir}/cut/action_log.parquet")
    cut = forecast.query_demand_forecast(spark, f"{scratch_dir}/cut")
    assert sorted(rows_of(cut)) == sorted(rows_of(spark.read.parquet(f"{scratch_dir}/forecast")))


def test_forecast_of_an_empty_log(spark, small_root, scratch_dir):
    read_table(spark, small_root, "action_log").limit(0).write.parquet(f"{scratch_dir}/action_log.parquet")
    assert forecast.query_demand_forecast(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_taste_from_clicks(spark, name, scratch_dir):
    root = os.path.join(data_root(), name)
    tastes = training.user_taste_from_clicks(spark, root)
    assert_same_rows(tastes, duck(root), training.USER_TASTE_FROM_CLICKS_SQL)
    # Written as tag lines and parsed again, the tastes stay the same.
    training.write_user_taste_from_clicks(spark, root, scratch_dir)
    parsed = users.tag_vectors(spark.read.text(scratch_dir), "uid")
    assert parsed.rejects.count() == 0
    read = {(r.uid, tag): score for r in parsed.rows.collect() for tag, score in r.asDict().items() if tag != "uid" and score}
    want = {(r.uid, r.tag): r.score for r in tastes.collect()}
    assert read.keys() == want.keys() and all(abs(read[k] - want[k]) < 1e-6 for k in want)


def test_a_tag_line_replaces_the_taste_from_clicks(spark):
    samples = spark.createDataFrame([("u", "5", "1"), ("u", "5", "1"), ("u", "6", "1"), ("v", "5", "1"), ("w", "5", "0")],
                                    "uid string, queryid string, label string")
    songs = spark.createDataFrame([("7\t摇滚_7:0.5,unknown:1",), ("8\t摇滚_7:0.2,民谣_7:0.3",), ("8\tbroken",)], "value string")
    features = spark.createDataFrame([(5, 7), (6, 8)], "queryid int, id bigint")
    tags = lambda *lines: spark.createDataFrame([(x,) for x in lines], "value string")
    taste = lambda lines: sorted((r.uid, r.tag, round(r.score, 9)) for r in
                                 click_taste.user_taste_from_clicks(samples, lines, songs, features).collect())
    both = [("u", "摇滚_7", 0.4), ("u", "民谣_7", 0.1), ("v", "摇滚_7", 0.5)]
    assert taste(tags("u\tbroken")) == sorted(both)
    assert taste(tags("v\t民谣_7:1")) == sorted(both[:2])
