"""Exact duplicates against grouping the lower-cased texts in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from visitspark.llm import exact_dedup

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = "Over there, Anders said, are ten more. " * 900
ROWS = [(1, "Hello"), (2, "hELLO"), (3, "hello "), (4, None), (5, ""), (6, "ÀB"), (7, "àb"), (8, "Àb"),
        (9, LONG), (10, LONG.upper()), (11, LONG + "x"), (12, "x" * 9000), (13, "x" * 9000), (13, "x" * 9000)]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(ASCII)].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def result(df):
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()))


def test_small_rows(spark):
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in ROWS], "doc_id long, text string, recipe string, kept boolean")
    assert result(exact_dedup.exact_duplicates(docs)) == expected(ROWS)


def test_identifiers_that_stand_for_two_chunks(spark, monkeypatch):
    """With an identifier that is the same for every chunk, texts still meet only their equals."""
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: exact_dedup.F.lit(7).cast("long"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert result(exact_dedup.exact_duplicates(docs)) == expected(ROWS)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in exact_dedup.documents(spark, path).select("doc_id", "text").collect()]
    assert result(exact_dedup.deduplicated_documents(spark, path)) == expected(rows)
