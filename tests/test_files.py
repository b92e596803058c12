"""Jobs over delivered files.  All log records, lines and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from songsift.jobs import search_log
from songsift.jobs.files import BAD_JSON, read_log_folders, run_training_table_from_files
from songsift.sources.days import MissingDaysError
from songsift.sources.sinks import beside, write_csv
from songsift.sources.tables import scan_csv


def _put(path: str, *lines: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_log_folders_reject_broken_lines_and_read_only_the_window(spark, scratch_dir):
    log = f"{scratch_dir}/from-2023-01-01/log"
    _put(f"{log}/2024-03-01/a.json", '{"id": 1, "q": "x", "anttypes": {"total": 2}}', "", '{"id": 3}', '{"id": 4, "q"')
    _put(f"{log}/2024-02-29/a.json", '{"id": 2, "q": ""}')
    _put(f"{log}/2024-02-28/a.json", '{"id": 9, "q": "outside"}')
    got = read_log_folders(spark, log, "2024-03-01", 2)
    rows = got.rows.select("dt", "id", "q", "anttypes.total").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        (dt.date(2024, 3, 1), 1, "x", 2.0), (dt.date(2024, 2, 29), 2, "", None), (dt.date(2024, 3, 1), 3, None, None)]
    assert [tuple(r) for r in got.rejects.collect()] == [('{"id": 4, "q"', BAD_JSON)]
    with pytest.raises(MissingDaysError):
        read_log_folders(spark, log, "2024-03-02", 2)
    assert read_log_folders(spark, log, "2024-03-02", 2, skip_missing=True).rows.count() == 2


def test_training_table_from_files_keeps_text(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    _put(f"{log}/2024-03-01/a.json", '{"id": 5, "q": "a", "anttypes": {"total": 4, "click": 1}}')
    samples = _put(f"{scratch_dir}/s.txt", 'u"1\t97\tc\t1\r', "\t97\tc\t", " u2\t\\N\tc\t0", "short")
    clients = _put(f"{scratch_dir}/c.txt", 'u"1\tiphone:1', "lonely")
    profiles = _put(f"{scratch_dir}/p.txt", " u2\t0\t2\tx")
    for _ in range(2):
        table = run_training_table_from_files(spark, log, samples, clients, profiles, f"{scratch_dir}/out", "2024-03-01", 1)
    got = {tuple(r) for r in table.select("uid", "queryid", "label", "client", "gender", "total", "click").collect()}
    assert got == {('u"1', "97", "1\r", "iphone", None, 4.0, 1.0), (" u2", "\\N", "0", None, "2", None, None)}
    rejected = scan_csv(spark, f"{scratch_dir}/out/quarantine/samples")
    assert {r.value for r in rejected.collect()} == {"short", "\t97\tc\t"}
    cohort = scan_csv(spark, f"{scratch_dir}/out/cohort_query_actions").select("queryid", "total").collect()
    assert {tuple(r) for r in cohort} == {("97", "4.0"), ("\\N", "0.0")}


def test_csv_keeps_every_text_apart(spark, scratch_dir):
    texts = [None, "", " ", '"', '""', "a\\", '\\"', "\\N", "x\r", "a\nb", "a,b", "null", "#", "歌"]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), f"{scratch_dir}/t")
    back = scan_csv(spark, f"{scratch_dir}/t", "i int, t string").orderBy("i").collect()
    assert [r.t for r in back] == texts


def test_feature_table_replaces_only_the_published_range(spark, scratch_dir):
    root, table = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/features"
    search_log.query_feature_table(spark, root, table, "2024-03-01", "2024-03-03", 3)
    again = search_log.query_feature_table(spark, root, table, "2024-03-03", "2024-03-04", 2)
    spark.range(1).write.parquet(beside(f"{table}/end_date=2024-03-01", "staging"))
    stored = spark.read.parquet(table)
    assert dict(stored.dtypes)["end_date"] == "date"
    for day, days in (("2024-03-01", 3), ("2024-03-02", 3), ("2024-03-03", 2), ("2024-03-04", 2)):
        want = search_log.query_action_features(spark, root, day, days, ordered=False)
        got = stored.where(F.col("end_date") == F.lit(day).cast("date")).select(*want.columns)
        assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)
    assert {r.end_date.day for r in again.select("end_date").distinct().collect()} == {3, 4}
