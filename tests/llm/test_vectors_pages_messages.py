"""Vectors, web archives and quoted messages on small invented rows."""

from __future__ import annotations

import numpy as np

from songsift.llm.components import connected_components
from songsift.llm.conversations import link_quotes
from songsift.llm.embeddings import cosine_groups
from songsift.llm.warc import payload_digest, read_records, write_archives


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}
    assert {k: v for k, v in got.items() if k != v} == want


def test_cosine_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.12 * rng.standard_normal(16)).tolist(), i % 4 if i % 11 else None) for i in range(400)]
    rows += [(500, rows[1][1], rows[1][2]), (501, None, 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1),
             (504, [None] + [1.0] * 15, 1), (505, [1.0, 2.0], 1), (506, [], 1)]
    usable = [(i, np.array(v), lab) for i, v, lab in rows if lab is not None and (i < 501 or i == 505)]
    links = {i: set() for i, *_ in rows}
    for i, v, lab in usable:
        for j, w, other in usable:
            if i != j and lab == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93:
                links[i].add(j)
    smallest = {i: i for i in links}
    for _ in links:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in links}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for bucket in (2048, 8):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cosine_groups(frame, bucket=bucket, recall=0.999999).collect()}
        assert got == {i: (len(links[i]), smallest[i], smallest[i] == i) for i in links}


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a.example/x y", "<p>same\r\n\r\n</p>"), (2, None, "<p>same\r\n\r\n</p>"), (3, "u", None), (4, "u", ""),
             (5, "u\nv", "é" * 5000), (6, "u", "z" * 300000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_archives(frame, scratch_dir, frame_bytes=1000)
    got = {r.page_id: r for r in read_records(index, scratch_dir).collect()}
    newest = {}
    for page, _, html in pages:
        newest[html or ""] = page
    for page, _, html in pages:
        payload = (html or "").encode()
        original = newest[html or ""]
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), payload_digest(payload))
        assert (got[page].record_type, got[page].refers_to) == (("response", None) if page == original else ("revisit", original))
        assert got[page].payload == (payload if page == original else None)
    assert read_records(index.where("page_id = 5"), scratch_dir).count() == 1
    assert write_archives(frame.where("false"), scratch_dir).count() == 0


def test_quotes_become_replies(spark):
    # Made-up messages of one thread, one side thread and odd rows.
    messages = [
        (1, 0, "a", "Shall we meet?\nAt noon."), (1, 1, "b", "> Shall we  MEET?\n> At noon.\n\nYes."),
        (1, 2, "a", "> > Shall we meet?\n> > At noon.\n>\n> Yes.\n\nGood."), (1, 3, "c", ">Shall we meet?\n>At noon.\nI can't."),
        (1, 4, "c", "> never written\nHm."), (1, 5, "a", None), (1, 6, "a", ""), (2, 1, "b", "> Yes.\nOther talk."), (None, 1, "b", "> Yes."),
    ]
    got = {(r.conv_id, r.turn): r for r in link_quotes(
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()}
    assert {k[1]: r.reply_to for k, r in got.items() if k[0] == 1} == {0: None, 1: 0, 2: 1, 3: 0, 4: None, 5: None, 6: None}
    assert {k[1]: (r.thread, r.depth) for k, r in got.items() if k[0] == 1 and k[1] < 5} == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (0, 1), 4: (4, 0)}
    assert [got[1, t].text for t in range(7)] == ["Shall we meet?\nAt noon.", "Yes.", "Good.", "I can't.", "Hm.", None, ""]
    assert got[2, 1].reply_to is None and got[None, 1].text == ""


def test_threads_of_any_length_are_followed_to_their_start(spark):
    # Made-up messages: a chain of 21, one answered by all others, and a chain that branches.
    chain = [(1, i, "a", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(21)]
    star = [(2, i, "a", ("> first\n" if i else "") + ("first" if i == 0 else f"answer {i}")) for i in range(9)]
    branches = [(3, i, "a", (f"> note {(i - 1) // 2}\n" if i else "") + f"note {i}") for i in range(15)]
    got = {(r.conv_id, r.turn): (r.thread, r.depth) for r in link_quotes(spark.createDataFrame(
        chain + star + branches, "conv_id long, turn long, role string, text string")).collect()}
    assert got == ({(1, i): (0, i) for i in range(21)} | {(2, i): (0, min(i, 1)) for i in range(9)}
                   | {(3, i): (0, (i + 1).bit_length() - 1) for i in range(15)})


def test_deeper_quotes_lead_past_missing_messages(spark):
    # Made-up messages: turns 1 and 6 are missing, turn 3 has no text.
    messages = [
        (1, 0, "a", "Who has the key?"), (1, 2, "a", "> > Who has the key?\n> I do.\nBring it."), (1, 3, "b", None),
        (1, 4, "a", "> > > > Who has the key?\n> > > I do.\n> > Bring it.\n> When?\nAt six."), (1, 5, "b", "> At six.\nFine."),
        (1, 7, "c", "> > > Who has the key?\n> > Never seen.\n> Nor this.\nLost."), (1, 8, "c", "> > Written later.\n> Nor this.\nHm."),
        (1, 9, "a", "Written later."), (2, 2, "a", "> > Who has the key?\n> I do.\nOther talk."),
    ]
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth) for r in link_quotes(
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {(1, 0): (None, 0, 0), (1, 2): (None, 0, 2), (1, 3): (None, 3, 0), (1, 4): (None, 0, 4), (1, 5): (4, 0, 5),
                   (1, 7): (None, 0, 3), (1, 8): (None, 8, 0), (1, 9): (None, 9, 0), (2, 2): (None, 2, 0)}


def test_buckets_of_any_size_give_the_same_links(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(3, 8))
    rows = [(i, "a", (centre[i % 3] + rng.normal(size=8) * 0.02).tolist()) for i in range(27)]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    for bucket in (1, 2, 2048):
        got = sorted(map(tuple, cosine_groups(vectors, bucket=bucket).collect()))
        assert got == [(i, 8, i % 3, i < 3) for i in range(27)]
