"""Taste-vector jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import collections
import os
import re

import pytest

from conftest import assert_same_rows, data_root, duck
from songsift.jobs import search_log, training, users
from songsift.schemas import TAG_VOCABULARY

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def parse_tag_line(value: str):
    """(key, vector) of a well-formed tag line, or None."""
    fields = value.rstrip("\t").split("\t")
    if len(fields) < 2:
        return None
    entries = [e for e in fields[1].split(",") if e != ""]
    vec = {t: 0.0 for t in TAG_VOCABULARY}
    for e in entries:
        parts = e.split(":")
        if len(parts) < 2 or not DECIMAL.fullmatch(parts[1]):
            return None
        if parts[0] in vec:
            vec[parts[0]] = float(parts[1])
    return fields[0], tuple(vec[t] for t in TAG_VOCABULARY)


def _values(spark, root, table):
    return [r.value for r in spark.read.parquet(f"{root}/{table}.parquet").collect()]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return all((x is None and y is None) or abs(x - y) <= 1e-6 for x, y in zip(a, b))


def _same_multiset(got, want):
    assert len(got) == len(want)
    key = lambda r: (r[0] is None, str(r[0]), tuple(round(x, 5) if x is not None else -1 for x in r[1]))
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g[0] == w[0] and _close(g[1], w[1]), (g, w)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_cohort_user_tags(spark, root):
    tags = collections.defaultdict(list)
    for v in _values(spark, root, "user_tag_lines"):
        parsed = parse_tag_line(v)
        if parsed:
            tags[parsed[0]].append(parsed[1])
    cohort = {v.split("\t", 1)[0] for v in _values(spark, root, "sample_lines")}
    want = []
    for uid in cohort:
        want.extend((uid, vec) for vec in tags[uid]) if tags[uid] else \
            want.append((None, (None,) * len(TAG_VOCABULARY)))
    df = training.cohort_user_tags(spark, root)
    assert df.columns == ["uid", *TAG_VOCABULARY]
    got = [(r[0], tuple(r[1:])) for r in df.collect()]
    _same_multiset(got, want)


def test_user_top_tags(spark, root):
    want = []
    for v in _values(spark, root, "user_tag_lines"):
        parsed = parse_tag_line(v)
        if not parsed:
            continue
        ranked = sorted(((s, -i, t) for i, (t, s) in enumerate(zip(TAG_VOCABULARY, parsed[1]))
                         if s > 0), reverse=True)[:3]
        want.extend((parsed[0], k + 1, t) for k, (_, _, t) in enumerate(ranked))
    got = [(r.uid, r.rank, r.tag) for r in users.user_top_tags(spark, root).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_cohort_query_song_tags(spark, root):
    con = duck(root)
    top = {str(qid): str(item) for item, qid in con.execute(
        f"SELECT id, queryid FROM ({search_log.QUERY_ACTION_FEATURES_SQL})").fetchall()
        if qid is not None}
    songs = collections.defaultdict(list)
    for v in _values(spark, root, "song_tag_lines"):
        parsed = parse_tag_line(v)
        if parsed:
            songs[parsed[0]].append(parsed[1])
    cohort = set()
    for v in _values(spark, root, "sample_lines"):
        fields = v.rstrip("\t").split("\t")
        if len(fields) >= 2:
            cohort.add(fields[1])
    want = []
    for qid in cohort:
        vecs = songs.get(top.get(qid), [])
        want.extend((qid, vec) for vec in vecs) if vecs else \
            want.append((qid, (None,) * len(TAG_VOCABULARY)))
    got = [(r[0], tuple(r[1:])) for r in training.cohort_query_song_tags(spark, root).collect()]
    _same_multiset(got, want)


def test_cohort_user_clients_sql_on_odd(spark):
    root = os.path.join(data_root(), "odd")
    assert_same_rows(training.cohort_user_clients(spark, root), duck(root),
                     training.COHORT_USER_CLIENTS_SQL)
