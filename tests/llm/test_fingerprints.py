"""Winnowed fingerprints against a plain Python selection over the same hashes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from visitspark.llm import fingerprints as fp

WORDS = "the quick brown fox jumps over a lazy dog while rain falls on old roofs of the small town".split()


def test_edited_text_and_likeness(spark, sf001):
    rows = {r.doc_id: r.text for r in fp.documents(spark, sf001).collect()}
    order = sorted(rows, reverse=True)
    following = {i: rows[order[(n + 1) % len(order)]] for n, i in enumerate(order)}
    out = fp.fingerprinted_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in out) == sorted(rows)
    printed = {r.doc_id: {x.split("@")[0] for x in r.fingerprint.split()} for r in out}
    for r in out:
        t, half = rows[r.doc_id], len(rows[r.doc_id]) // 2
        edited = t[:len(t) - half] + following[r.doc_id][:half]
        assert r.n_chars == len(t)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = printed[r.doc_id], printed[order[(order.index(r.doc_id) + 1) % len(order)]]
        assert r.near_next == pytest.approx(len(a & b) / len(a | b))
        c = {x.split("@")[0] for x in r.edited_fingerprint.split()}
        assert r.near_edited == pytest.approx(len(a & c) / len(a | c))


def test_least_hash_of_each_window_rightmost_first(spark):
    text = " ".join(WORDS * 3 + ["end"] * 40)
    df = spark.createDataFrame([(text,)], "text string")
    words = text.split()
    runs = [" ".join(words[i:i + fp.RUN]) for i in range(len(words) - fp.RUN + 1)]
    cols = ", ".join(f"split(r, ' ')[{j}]" for j in range(fp.RUN))
    hashed = dict(spark.createDataFrame([(r,) for r in set(runs)], "r string").selectExpr(
        "r", f"shiftrightunsigned(xxhash64({cols}), {fp.POSITION_BITS + 1})").collect())
    hashes = [hashed[r] & ((1 << 39) - 1) for r in runs]
    want = []
    for s in range(len(hashes) - fp.WINDOW + 1):
        i = min(range(s, s + fp.WINDOW), key=lambda j: (hashes[j], -j))
        if i not in want:
            want.append(i)
    got = df.select(fp.as_string(fp.winnow(fp.F.col("text")))).first()[0]
    assert [int(x.split("@")[1]) for x in got.split()] == want
    assert [int(x.split("@")[0], 16) for x in got.split()] == [hashes[i] for i in want]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "漢字かな" * 30), (6, "a" * 50000), (7, "\U0001f600x" * 9), (7, "\U0001f600x" * 9)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _range int")
    out = fp.fingerprint_edits(docs).collect()
    assert sorted(r.doc_id for r in out) == [i for i, _ in rows]
    by = {r.doc_id: r for r in out}
    assert by[1].fingerprint == by[3].fingerprint == "" and by[1].near_next == 0
    assert by[3].near_next == 1.0
    assert by[1].edited_sha256 == hashlib.sha256(b"").hexdigest()
    assert len(by[5].fingerprint.split()) > 5
    assert fp.fingerprint_edits(docs.where("doc_id = 4")).first().near_next == 1.0
    assert fp.fingerprint_edits(docs.where("doc_id > 9")).count() == 0


def test_ranges_do_not_change_the_next_row(spark):
    ids = [3 * i for i in range(500)]
    rows = fp.with_next(spark.createDataFrame([(i, i) for i in ids], "k long, v long"), "k", ["v"], rows_per_range=3).collect()
    assert {r.k: r.next_v for r in rows} == {i: ids[n - 1] for n, i in enumerate(ids)}


def test_positions_of_very_long_texts(spark):
    places = [0, 1 << 24, (1 << 31) - 2]
    entries = F.array(*[fp._entry(F.lit(-5).cast("long"), F.lit(p)) for p in places])
    text = spark.range(1).select(fp.as_string(entries)).first()[0]
    hashes, found = zip(*[entry.split("@") for entry in text.split(" ")])
    assert set(hashes) == {"ffffffff"} and [int(p) for p in found] == places
