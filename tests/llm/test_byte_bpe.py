"""Byte-level BPE against the tiktoken library, and the round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from visitspark.llm import byte_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
# The vocabulary's split pattern, as its publishers give it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")


def expected(rows):
    with open(PATH, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    out = []
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        out.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out)


def test_all_documents(spark, odd):
    rows = [tuple(r) for r in byte_bpe.documents(spark, odd).select("doc_id", "text").collect()]
    assert sorted(map(tuple, byte_bpe.encoded_documents(spark, odd).collect())) == expected(rows)


@pytest.mark.parametrize("remembered", [0, 5, 1000])
def test_odd_rows(spark, remembered):
    rows = [(1, None), (2, ""), (3, "  \n\n a b c  "), (4, "It's we'll 'S x''s <|endoftext|>"), (5, "漢字 émigré \U0001f600\U0001f600 ½ ٣"),
            (6, "a" * 300), (7, "x\x00\x1c\x7f\x85y\t\r\n"), (7, "twice"), (7, "twice"), (8, "é ὀδός Straße " * 400)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    assert sorted(map(tuple, byte_bpe.digests(docs, PATH, remembered).collect())) == expected(rows)
    assert byte_bpe.digests(docs.where("doc_id > 10"), PATH).count() == 0


def test_both_ways_of_merging_agree():
    with open(PATH, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    draw = random.Random(5)
    for _ in range(300):
        word = bytes(draw.choices(b"aaabethn \xc3\xa9\xe6", k=draw.randint(1, 90)))
        assert byte_bpe.merge_short(word, ranks) == byte_bpe.merge_long(word, ranks)
