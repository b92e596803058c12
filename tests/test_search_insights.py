"""Spelling corrections, song sets, demand shifts, artist names over time, query summaries and related queries."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from songsift.functions.queryid import query_id_py
from songsift.jobs import charts, search_log, sketches
from songsift.plans import related
from songsift.plans.demand import best_cuts
from songsift.plans.sketches import new_and_returning_queries
from songsift.plans.spelling import spelling_corrections
from songsift.sources.tables import read_action_log


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _corrections(texts: dict[str, int], factor: float) -> set:
    found = set()
    for text, rows in texts.items():
        options = [(e, -n, other) for other, n in texts.items() if other != text and n >= factor * rows
                   and abs(len(other) - len(text)) < 3 and (e := _edits(text, other)) <= 2 and 2 * e < len(text)]
        if options:
            e, n, other = min(options)
            found.add((text, other, e, rows, -n))
    return found


def test_corrections_equal_those_of_all_pairs(spark):
    """Made-up words of all lengths with random edits, beyond ASCII too."""
    rng = np.random.default_rng(4)
    letters = list("abc中é😀")
    texts = Counter()
    for size in [1, 2, 3, 4, 5, 6, 9, 15, 18, 19, 20, 21, 22, 23, 24, 30, 45, 200]:
        for _ in range(4):
            word = list(rng.choice(letters, size))
            texts["".join(word)] += int(rng.integers(1, 9))
            for _ in range(6):
                other = list(word)
                for _ in range(rng.integers(1, 4)):
                    at = int(rng.integers(0, len(other) + 1))
                    other[at:at + int(rng.integers(0, 2))] = list(rng.choice(letters, int(rng.integers(0, 2))))
                if other:
                    texts["".join(other)] += int(rng.integers(1, 5))
    table = spark.createDataFrame(list(texts.items()), "text string, rows long")
    want = _corrections(texts, 2)
    assert {tuple(r) for r in spelling_corrections(table).collect()} == want and len(want) > 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_of_a_log(spark, folder):
    root = os.path.join(data_root(), folder)
    texts = dict(duck(root).execute("""
        SELECT trim(regexp_replace(lower(q), ' +', ' ', 'g'), ' ') AS text, count(*)
        FROM (SELECT DISTINCT * FROM action_log WHERE q IS NOT NULL) GROUP BY 1 HAVING text != ''""").fetchall())
    assert {tuple(r) for r in charts.query_spelling_corrections(spark, root).collect()} == _corrections(texts, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_artist_history_and_names_match_their_statements(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duck(root)
    assert_same_rows(charts.artist_alias_history(spark, root), con, charts.ARTIST_ALIAS_HISTORY_SQL)
    assert_same_rows(charts.action_log_artist_names(spark, root), con, charts.ACTION_LOG_ARTIST_NAMES_SQL)


@pytest.mark.parametrize("one_in", [500, 40])
def test_song_sets_equal_counted_ones(spark, small_root, one_in):
    baskets = defaultdict(set)
    for r in read_action_log(spark, small_root).where("q IS NOT NULL AND id IS NOT NULL").select("dt", "q", "id").collect():
        baskets[r.dt, query_id_py(r.q)].add(r.id)
    level, want = {frozenset([i]) for b in baskets.values() for i in b}, {}
    while level:
        counted = {s: n for s in level if (n := sum(s <= b for b in baskets.values())) >= 2 and n * one_in >= len(baskets)}
        want |= {tuple(sorted(s)): n for s, n in counted.items() if len(s) > 1}
        level = {a | b for a, b in itertools.combinations(counted, 2) if len(a | b) == len(a) + 1}
    got = {tuple(r.songs): r.baskets for r in charts.songs_chosen_together(spark, small_root, one_in).collect()}
    assert got == want


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    values = np.sqrt(np.vstack([rng.poisson(rng.choice([1, 4, 30], 9)) for _ in range(60)] + [np.zeros(9), np.arange(9) // 3 * 9]))
    for row, got in zip(values, best_cuts(values, 3.0)):
        options = []
        for n in range(9):
            for cuts in itertools.combinations(range(1, 9), n):
                parts = np.split(row, cuts)
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 3.0 * n, n, cuts[::-1]))
        least = min(options)[0]
        assert tuple(np.flatnonzero(got)[::-1]) == min(o[1:] for o in options if o[0] < least + 1e-6)[1]


def test_demand_shifts_of_a_log(spark, small_root):
    volume = defaultdict(Counter)
    for r in search_log.daily_query_volume(spark, small_root).collect():
        volume[r.queryid][r.dt] = r.rows
    first, last = min(d for v in volume.values() for d in v), max(d for v in volume.values() for d in v)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    shifts = defaultdict(list)
    for r in search_log.query_demand_shifts(spark, small_root).orderBy("queryid", "day").collect():
        shifts[r.queryid].append(r)
    assert shifts
    for query, found in shifts.items():
        edges = [0, *[(r.day - first).days for r in found], len(days)]
        means = [np.mean([volume[query][d] for d in days[a:b]]) for a, b in zip(edges, edges[1:])]
        assert np.allclose([(r.before, r.after) for r in found], list(zip(means, means[1:])))


def test_new_queries_from_summaries(spark, small_root, scratch_dir):
    seen = defaultdict(set)
    for r in read_action_log(spark, small_root).where("q IS NOT NULL").select("dt", "q").distinct().collect():
        seen[r.dt].add(query_id_py(r.q))
    weekly = sketches.new_and_returning_queries(spark, small_root, summaries=f"{scratch_dir}/days").collect()
    assert {r.first_day for r in weekly} == {d - dt.timedelta(days=d.weekday()) for d in seen}
    own = [(dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (dt.date(2024, 2, 3), dt.date(2024, 3, 9)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    asked = new_and_returning_queries(spark.read.parquet(f"{scratch_dir}/days"), own).collect()
    assert len(asked) == 2
    for r in weekly + asked:
        within = set().union(*[q for d, q in seen.items() if r.first_day <= d <= r.last_day])
        before = set().union(*[q for d, q in seen.items() if d < r.first_day])
        assert (r.queries, r.new_queries, r.returning_queries) == (len(within), len(within - before), len(within & before))


def test_nearest_vectors_equal_a_full_search_in_one_block(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(300, 4)).astype(np.float32)
    rows[5] = rows[6]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "queryid int, vector array<float>").coalesce(1)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T - 9 * np.eye(300)
    want = {(i, int(j)) for i in range(300) for j in np.argsort(-close[i])[:5]}
    got = {(r.queryid, r.other) for r in related.nearest_queries(table, 5).collect()}
    assert len(got & want) > 0.98 * len(want)
    one = related.nearest_queries(table.where(F.col("queryid") == 1))
    assert one.count() == 0 and related.nearest_queries(table.where("false")).count() == 0
