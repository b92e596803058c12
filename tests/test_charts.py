"""Weekly chart, suggestions and artist history."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from songsift.jobs import charts
from songsift.plans.charts import artist_alias_history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_match_their_statements(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duck(root)
    assert_same_rows(charts.weekly_artist_chart(spark, root), con, charts.WEEKLY_ARTIST_CHART_SQL)
    assert_same_rows(charts.query_completions(spark, root), con, charts.QUERY_COMPLETIONS_SQL)


def test_artist_history_spans(spark):
    """Made-up changes: a repeat, a rename, a tie won by the delete, a return, and an invalid record."""
    changes = [("ADD", 1, 1, "a", 99), ("UPDATE", 2, 1, "a", 99), ("UPDATE", 3, 1, "b", 99), ("ADD", 4, 1, "c", 99), ("DELETE", 4, 1, "c", 99),
               ("ADD", 5, 1, None, 99), ("UPDATE", 6, 1, None, 1), ("ADD", 1, None, "x", 99), ("Add", 1, 2, "x", 99), ("ADD", 9, 3, "z", 99)]
    feed = spark.createDataFrame(changes + changes[:3], "op string, day int, ID long, Name string, Valid long").selectExpr(
        "op", "timestamp(date_add(date'2024-01-01', day)) AS ts", "struct(ID, Name, CAST(NULL AS string) AS AliasKeyword, Valid) AS dataFields")
    got = {(r.ID, r.Name, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in artist_alias_history(feed).collect()}
    assert got == {(1, "a", 1, 3), (1, "b", 3, 4), (1, None, 5, 6), (3, "z", 9, None)}
