"""Packed sequences: every token once and in order, no sequence too long, and few of them."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from visitspark.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")


def encoded(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [[*x.ids, 0] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(places, ids, size):
    """``places`` hold exactly the pieces of ``ids`` (by document), and fill their sequences without gaps."""
    expected = [(doc, at // size, at, len(found[at:at + size]), zlib.crc32(np.array(found[at:at + size], "<u4").tobytes()))
                for doc, found in ids for at in range(0, len(found), size)]
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in places) == Counter(expected)
    ordered = sorted(places, key=lambda p: (p.sequence_id, p.offset))
    sequences = 0
    for _, held in groupby(ordered, lambda p: p.sequence_id):
        end = 0
        for p in held:
            assert p.offset == end
            end += p.length
        assert end <= size
        sequences += 1
    return sequences


@needs_tokenizer
def test_all_documents(spark, odd):
    docs = packing.documents(spark, odd).select("doc_id", "text").collect()
    ids = list(zip([d.doc_id for d in docs], encoded([d.text for d in docs])))
    sequences = check(packing.packed_documents(spark, odd).collect(), ids, 2048)
    assert sequences <= -(-sum(len(x) for _, x in ids) // 2048) + 1


@needs_tokenizer
def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, "the same text"), (4, "the same text"), (None, "no id"), (5, "word " * 70), (6, "x " * 15)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, length int")
    places, pieces = packing.pack_documents(table, PATH, size=16)
    ids = list(zip([r[0] for r in rows], encoded([r[1] for r in rows])))
    held = places.collect()
    check(held, ids, 16)
    tokens = {r.key: np.frombuffer(r.ids, "<u2").tolist() for r in pieces.collect()}
    for row in packing.packed_sequences(places, pieces).collect():
        mine = sorted((p.offset, p.key) for p in held if p.sequence_id == row.sequence_id)
        assert np.frombuffer(row.ids, "<u2").tolist() == [t for _, key in mine for t in tokens[key]]
    assert packing.pack_documents(table.where("doc_id > 9"), PATH)[0].collect() == []


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=40))
def test_plans_use_every_piece_once(counts):
    plan = packing.plan_sequences(counts, 40)
    used = Counter()
    for lengths, times in plan:
        assert times > 0 and sum(length * n for length, n in lengths.items()) <= 40
        used.update({length: n * times for length, n in lengths.items()})
    assert used == Counter(counts)
    # No two sequences could be joined, so at least half of the room is used.
    assert sum(t for _, t in plan) <= 2 * sum(length * n for length, n in counts.items()) / 40 + 1


def test_exact_complements_are_found():
    # 7 + 3, 6 + 2 + 2, 5 + 3 + 1 + 1 fill ten places each.
    plan = packing.plan_sequences({7: 1, 6: 1, 5: 1, 3: 2, 2: 2, 1: 2}, 10)
    assert sum(times for _, times in plan) == 3
    assert packing.plan_sequences({1: 25}, 10) == [({1: 10}, 2), ({1: 5}, 1)]
    assert packing.plan_sequences({}, 10) == []
