"""Graph plans against brute-force versions on small graphs."""

from __future__ import annotations

import os

import numpy as np

from conftest import data_root
from songsift.jobs import graph as graph_jobs
from songsift.plans import graph


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, s in edges:
        a, b = find(("q", q)), find(("s", s))
        if a != b:
            parent[a] = b
    groups = {}
    for q, _ in edges:
        groups.setdefault(find(("q", q)), set()).add(q)
    return {q: (min(g), len(g)) for g in groups.values() for q in g}


def test_components_chain_and_islands(spark):
    # a long chain q0 - s0 - q1 - s1 - ... and two islands
    edges = [(i, 1000 + i) for i in range(40)] + [(i + 1, 1000 + i) for i in range(40)]
    edges += [(500, 2000), (501, 2000), (502, 2001)]
    df = spark.createDataFrame(edges, "queryid int, song bigint")
    got = {r.queryid: (r.component, r.queries) for r in graph.query_components(df).collect()}
    assert got == _union_find(edges)


def test_components_on_log(spark):
    root = os.path.join(data_root(), "sf0.001")
    logs = spark.read.parquet(f"{root}/action_log.parquet")
    edges = [(r.queryid, r.song) for r in graph.query_song_edges(logs).collect()]
    got = {r.queryid: (r.component, r.queries)
           for r in graph_jobs.query_song_components(spark, root).collect()}
    assert got == _union_find(edges)


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({("query", q) for q, _, _ in edges} | {("song", s) for _, s, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for q, s, w in edges:
        m[ix[("song", s)], ix[("query", q)]] += w
        m[ix[("query", q)], ix[("song", s)]] += w
    m = m / m.sum(axis=0, keepdims=True)
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_matches_linear_solve(spark):
    root = os.path.join(data_root(), "sf0.001")
    logs = spark.read.parquet(f"{root}/action_log.parquet")
    edges = [(r.queryid, r.song, r.weight)
             for r in graph.query_song_edges(logs, weighted=True).collect()]
    want = _exact_pagerank(edges)
    got = {(r.kind, r.node): r.score for r in graph_jobs.song_query_pagerank(spark, root).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-8 * value


def test_pagerank_needs_few_rounds(spark):
    # a long chain, along which plain steps take about 140 rounds
    edges = [(i, 1000 + i, 1 + i % 3) for i in range(30)] + [(i + 1, 1000 + i, 2) for i in range(30)]
    ranks = graph.pagerank(spark.createDataFrame(edges, "queryid int, song bigint, weight bigint"), max_iter=40).collect()
    want = _exact_pagerank(edges)
    assert {(r.kind, r.node) for r in ranks} == set(want)
    assert all(abs(r.score - want[r.kind, r.node]) <= 1e-8 * r.score for r in ranks)
