"""Operators over documents, against plain readings of small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from songsift.llm.contamination import benchmark_matches
from songsift.llm.language import predict_language, train_context_trees
from songsift.llm.mixing import mix_sources
from songsift.llm.quality import score_quality
from songsift.llm.simhash import simhash_groups
from songsift.llm.substring import remove_repeated_passages
from songsift.llm.toxicity import score_toxicity, toxicity, train_compression_distance

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: random ones, copies, near copies, a shared passage, odd white space, empty and null."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(60))
                             for _ in range(n))
    long, passage = say(400), say(50)
    near = long.split(" ")
    near[200] = "Changed"
    return [say(90), long, long, " ".join(near), f"{say(20)}\n{passage}\t{say(30)}", f"{say(10)} {passage}", passage.upper(),
            "one", "two words", "", None, "  \t ", say(40) + " " + say(3), "x " * 80, say(8000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", "kept", "kept") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages(docs):
    window = 35
    words = {i: WORDS.findall(t or "") for i, t in enumerate(_texts())}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, keep_spacing=False).collect()}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))
        assert got[doc].text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert got[doc].row == "kept"
    assert got[1].n_removed == 400 and got[13].n_removed == 80
    assert remove_repeated_passages(docs.where("false")).count() == 0


def _fingerprint(text: str | None) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = {i: _fingerprint(t) for i, t in enumerate(_texts())}
    group = dict.fromkeys(prints)
    for i in sorted(prints):
        if group[i] is None:
            todo = [i]
            while todo:
                at = todo.pop()
                group[at] = i
                todo += [j for j in prints if group[j] is None and (prints[at] ^ prints[j]).bit_count() <= 3]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash_groups(docs.where("false")).count() == 0
    assert simhash_groups(docs.union(docs)).count() == 2 * len(prints)


def test_language_of_made_up_words(spark):
    """Two invented languages with words of their own."""
    rng = random.Random(2)
    stems = {"aa": ["kato", "mika", "tuno"], "bb": ["schrig", "flenz", "drosch"]}
    say = lambda lang: " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(30))
    train = spark.createDataFrame([(i, say(x), x) for i, x in enumerate(["aa", "bb"] * 30)] + [(99, None, "aa"), (98, "?", None)],
                                  "doc_id long, text string, lang string")
    trees = train_context_trees(train)
    test = [(0, say("aa"), "aa"), (1, say("bb"), "bb"), (2, None, "und"), (3, "", "und"), (4, "12 - 3", "und"),
            (5, say("bb").upper(), "bb"), (6, "中" * 4, None)]
    got = {r.doc_id: r for r in predict_language(spark.createDataFrame(test, "doc_id long, text string, score string"), trees).collect()}
    assert all(got[i].lang_pred == want for i, _, want in test if want)
    assert got[2].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    nothing = train_context_trees(train.where("false"))
    assert {r.lang_pred for r in predict_language(train, nothing).collect()} == {"und"}


def test_benchmark_items_with_edits(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([5, 12, 30, 60])] + [(9, None), (10, ""), (11, "w1 w2")]
    edited = items[2][1].split(" ")
    edited[4] = "other"
    del edited[20]
    noise = lambda: " ".join(rng.choices(words, k=100))
    texts = [noise(), f"{noise()}\n{items[1][1].upper()} {noise()}", f"{noise()} {' '.join(edited)} {noise()}", items[3][1],
             f"{items[0][1]} {items[1][1]}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.edits, r.start_word, r.end_word) for r in benchmark_matches(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(1, 1): (0, 100, 112), (2, 2): (2, 100, 129), (3, 3): (0, 0, 60), (4, 0): (0, 0, 5), (4, 1): (0, 5, 17)}
    in_blocks = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=200)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == set(got)


def test_mixture_meets_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                    F.when(F.col("id") % 10 > 0, "large").otherwise("small").alias("source"), F.lit(1).alias("copy"))
    mixed = mix_sources(docs, {"large": 1, "small": 3})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] - 4500) < 5 * 4500 ** 0.5 + 5 * 600 ** 0.5 * 7.5 and abs(sizes["large"] - 1500) < 250
    times = Counter(r["count"] for r in mixed.where("source = 'large'").groupBy("doc_id").count().collect())
    assert abs(times[1] / 5400 - 0.2104) < 0.03
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs, {"large": 1, "small": 3}).collect()))
    assert mix_sources(docs.where("false")).count() == 0


def test_mixture_keeps_null_source_and_columns(docs):
    mixed = mix_sources(docs, epochs=40.0)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.where("source IS NULL").count() > 0


def test_learned_scores_on_odd_texts(docs):
    scored = score_quality(docs).collect()
    assert len(scored) == docs.count() and all(0 <= r.quality_score <= 1 for r in scored)
    none = train_compression_distance(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert all(r.score < 1e-9 and r.predicted == 0 for r in score_toxicity(docs, none).collect())


def test_toxicity_from_made_up_insults(spark):
    rng = random.Random(8)
    words = [a + b for a in "ba ke li mo nu pra sto tri".split() for b in "den fal gor him jat".split()]
    bad = ["grumpox", "snarvle", "blightwit"]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=80)
        if i % 3 == 0:
            text[rng.randrange(80)], text[rng.randrange(80)] = rng.choices(bad, k=2)
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_compression_distance(docs.where("doc_id < 700"), docs)
    right = [r.predicted == r.toxic for r in score_toxicity(docs.where("doc_id >= 700"), model).collect()]
    assert sum(right) / len(right) > 0.9


def test_held_out_labels_play_no_part_in_training(spark, scratch_dir):
    # Made-up insults; the further labels are all of held-out documents.
    rng = random.Random(9)
    words = [a + b for a in "ba ke li mo nu pra sto tri".split() for b in "den fal gor him jat".split()]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["grumpox", "snarvle"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    further = spark.range(1000, 101000).where("crc32(string(id)) % 5 = 0").select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    found = []
    for name, labels in (("few", docs.select("doc_id", "toxic")), ("many", docs.select("doc_id", "toxic").union(further))):
        docs.select("doc_id", "text").write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        found.append({r.doc_id: (r.score, r.predicted) for r in toxicity(spark, f"{scratch_dir}/{name}").collect()})
    assert found[0] == found[1]
    assert sum(found[0][i][1] == toxic for i, _, toxic in rows) > 540


def test_toxicity_from_ten_labels_and_in_long_texts(spark):
    # Made-up insults; ten toxic documents to learn from, then one toxic passage inside long clean texts.
    rng = random.Random(11)
    words = [a + b + c for a in "ba ke li mo nu pra sto tri".split() for b in "den fal gor him jat".split() for c in "a e i o u".split()]
    bad = ["grumpox", "snarvle", "blightwit"]
    say = lambda n, toxic=False: " ".join(rng.choice(bad) if toxic and i % 12 == 5 else rng.choice(words) for i in range(n))
    rows = [(i, say(120, i < 10), int(i < 10)) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_compression_distance(docs, docs)
    test = [(i, say(120, i < 20), int(i < 20)) for i in range(60)]
    test += [(100 + i, " ".join([say(4000), say(300, i < 5), say(4000)]), int(i < 5)) for i in range(10)]
    found = score_toxicity(spark.createDataFrame(test, docs.schema), model).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 66
    assert all(r.predicted == r.toxic for r in found if r.doc_id >= 100)
    assert score_toxicity(docs.where("false"), model).count() == 0


def test_very_high_repetition_rates(spark):
    """One short source repeated a hundred thousand times, and documents without an id, which draw for themselves."""
    docs = spark.createDataFrame([(1, "a", "small", "x")] + [(None, f"{i:05d}" * 400, "large", "x") for i in range(100)],
                                 "doc_id long, text string, source string, name string")
    sizes = {(r.doc_id, r.text[:5]): r["count"] for r in mix_sources(docs).groupBy("doc_id", "text").count().collect()}
    assert abs(sizes[1, "a"] - 100_000) < 5 * 100_000 ** 0.5
    assert 10 < len(sizes) - 1 < 70  # a mean of 0.5 leaves out 61 of 100


def test_benchmark_recall_by_length(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    items, texts = [], []
    for size, count in ((3, 5), (60, 20), (250, 12), (1000, 5)):
        for _ in range(count):
            item = rng.choices(words, k=size)
            edited = list(item)
            for at in rng.sample(range(size), int(size * 0.19)):
                edited[at] = rng.choice([rng.choice(words), f"{rng.choice(words)} {edited[at]}", ""])
            items.append((len(items), " ".join(item)))
            texts.append((len(texts), " ".join(rng.choices(words, k=30) + [w for w in edited if w] + rng.choices(words, k=30))))
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(8),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    for first, count in ((0, 5), (5, 20), (25, 12), (37, 5)):
        assert sum((i, i) in found for i in range(first, first + count)) >= 0.9 * count
    assert all(a == b for a, b in found)
    assert benchmark_matches(spark.createDataFrame([], "doc_id long, text string"),
                             spark.createDataFrame([], "item_id long, text string")).count() == 0
