"""Column functions on hand-built rows."""

from __future__ import annotations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songsift.functions import classify_client, normalize_code, query_id
from songsift.functions.queryid import query_id_py
from songsift.plans.users import tag_line_rows, tag_vectors
from songsift.schemas import TAG_VOCABULARY

HASH_VECTORS = [
    ("", 0), ("a", 97), ("ab", 12805), ("hello", 792145550), ("hello world", 1310283332),
    ("摇滚", 3391279), ("😀", 7308599), ("a😀b", 1175491394),
    ("yemdoa", 1562774273), ("fvpjup", 1562774273), ("HELLO", 792145550),
]


def test_query_id_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in HASH_VECTORS] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", query_id("s").alias("h")).collect()}
    for text, want in HASH_VECTORS:
        assert got[text] == want, text
        assert query_id_py(text) == want
    assert got[None] is None


@settings(max_examples=1, deadline=None, phases=[Phase.generate])
@given(st.lists(st.text(max_size=40), min_size=50, max_size=50))
def test_query_id_matches_python_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", query_id("s").alias("h")).collect()
    for r in rows:
        assert r.h == query_id_py(r.s)
        assert 0 <= r.h < 2 ** 31


CLIENT_CASES = [
    ("pc:0.9,android:0.1", "android", "android"),
    ("android:0.1,iphone:0.9", "android", "android"),
    ("iPhone:0.9,android:0.1", "android", "iphone"),
    ("androidtv:1", "android", "android"),
    ("pc:1, iphone:1", "other", "other"),
    ("", "other", "other"),
    ("iphone_x:1,", "iphone", "iphone"),
    (None, "other", "other"),
]


def test_classify_client(spark):
    df = spark.createDataFrame([(c[0],) for c in CLIENT_CASES], "l string")
    rows = df.select(classify_client("l").alias("s"),
                     classify_client("l", ignore_case=True).alias("f")).collect()
    for (lst, strict, folded), r in zip(CLIENT_CASES, rows):
        assert (r.s, r.f) == (strict, folded), lst


def test_normalize_code(spark):
    vals = ["0", "1", "2", "3", "01", " 1", "2 ", "", "M", None]
    want = ["0", "1", "2", "0", "0", "0", "0", "0", "0", "0"]
    df = spark.createDataFrame([(v,) for v in vals], "g string")
    assert [r[0] for r in df.select(normalize_code("g")).collect()] == want


def _vector(spark, line):
    rows = tag_vectors(spark.createDataFrame([(line,)], "value string")).rows.collect()
    return None if not rows else [rows[0][t] for t in TAG_VOCABULARY]


def test_tag_vector_last_wins_and_unknown_ignored(spark):
    v = _vector(spark, "u1\t摇滚_7:0.25,nope:1,摇滚_7:0.75,")
    assert v[0] == 0.75 and all(x == 0.0 for x in v[1:])


def test_tag_vector_text_after_second_colon(spark):
    v = _vector(spark, "u1\tR&B/Soul_96:0.5:junk")
    assert v[20] == 0.5 and sum(v) == 0.5


@pytest.mark.parametrize("line", ["u1\tnope:abc", "u1\t摇滚_7", "u1", "u1\t"])
def test_tag_line_malformed(spark, line):
    parsed = tag_line_rows(spark.createDataFrame([(line,)], "value string"))
    assert parsed.rows.count() == 0
    assert parsed.rejects.count() == 1


def test_tag_empty_list_and_empty_name(spark):
    assert _vector(spark, "u1\t\tx") == [0.0] * 38
    assert _vector(spark, "u1\t:0.5") == [0.0] * 38


def test_tag_scores_are_float(spark):
    df = tag_vectors(spark.createDataFrame([("u\t摇滚_7:0.1",)], "value string")).rows
    assert dict(df.dtypes)["摇滚_7"] == "float"
    assert df.select(F.col("`摇滚_7`")).first()[0] == pytest.approx(0.1)


def test_scan_delimited_file_modes(spark, scratch_dir):
    import os

    from songsift.sources.lines import scan_delimited_file
    path = os.path.join(scratch_dir, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("u1\t97\tx\t1\nu2\t98\nu3\t99\ty\t0\t\t\n")
    fields = {"uid": 0, "queryid": 1, "label": 3}
    parsed = scan_delimited_file(spark, path, fields, 4)
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [("u1", "97", "1"), ("u3", "99", "0")]
    assert [r.value for r in parsed.rejects.collect()] == ["u2\t98"]
    assert scan_delimited_file(spark, path, fields, 4, on_malformed="drop").count() == 2
    with pytest.raises(ValueError):
        scan_delimited_file(spark, path, fields, 4, on_malformed="fail")


def test_query_id_from_text_is_canonical(spark):
    from songsift.functions.queryid import query_id_from_text
    vals = ["97", "007", " 97", "97 ", "+97", "-0", "0", "", "x", "2147483648", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(query_id_from_text("t")).collect()]
    assert got == [97, None, None, None, None, None, 0, None, None, None, None]


def test_cluster_conf_sizes_partitions():
    from songsift.session import cluster_conf
    conf = cluster_conf(largest_shuffle_bytes=10 * 1024 ** 4, streaming_state=True)
    assert int(conf["spark.sql.shuffle.partitions"]) == 81920
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]
    assert int(cluster_conf(1)["spark.sql.shuffle.partitions"]) == 200
