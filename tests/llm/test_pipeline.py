"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, known_language, one_of_near_copies, run

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_letters_stay_without_known_languages(spark, scratch_dir, lang):
    texts = ["Some words.", "中文", "12 - 3", "", None, "é"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], SCHEMA)
    kept = known_language(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def test_one_row_of_each_group_of_near_copies_stays(spark, scratch_dir):
    """Rows without an id, repeated rows, and one id with two texts."""
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (3, c.upper()), (None, c), (5, d), (5, e), (5, e)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    kept = one_of_near_copies(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (0, b), (3, c.upper()), (5, d), (5, e)])


def test_all_stages_keep_foreign_columns_and_odd_ids(spark, scratch_dir):
    """Made-up documents whose extra columns are named like those the operators add."""
    rng = random.Random(8)
    say = lambda n: " ".join(f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    item, passage = say(20), say(50)
    texts = {"plain": say(300), "other": say(300), "leak": f"{say(40)} {item} {say(40)}", "one": f"{say(200)} {passage}",
             "two": f"{passage} {say(200)}", "digits": "1 2 3", "none": None}
    ids = {"plain": None, "other": 5, "leak": None, "one": 7, "two": 7, "digits": 8, "none": 9}
    rows = [(ids[k], t, "en", "web", len(t or ""), k, 7.5, 3, 4, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, name string, "
                                       "score double, copy int, n_removed int, found string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "wordaaa")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.schema.names == [*"doc_id text lang source n_chars name score copy n_removed found".split()]
    kept = {r.name: r for r in docs.collect()}
    assert set(kept) == {"plain", "other", "one", "two"}
    assert all((r.score, r.copy, r.n_removed, r.found) == (7.5, 3, 4, "x") for r in kept.values())
    assert kept["plain"].text == texts["plain"] and passage not in kept["one"].text + kept["two"].text
    assert kept["one"].n_chars == len(kept["one"].text)
    final = run(spark, scratch_dir)
    assert final.columns == docs.columns and {r.name for r in final.collect()} <= set(kept)


def test_empty_corpus_passes_all_stages(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert run(spark, scratch_dir).count() == 0
