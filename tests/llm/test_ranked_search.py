"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from visitspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(docs, queries, best=10):
    held = [(i, Counter(TERM.findall(t.translate(UPPER)))) for i, t in docs if t is not None]
    held = [(i, c, c.total()) for i, c in held if c]
    number, length = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        asked, scores = Counter(TERM.findall((text or "").translate(UPPER))), []
        for i, c, n in held:
            m = 25 + 75 * n * number // length
            score = sum(k * math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in asked.items() if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_all_documents(spark, odd):
    docs = [tuple(r) for r in ranked_search.documents(spark, odd).select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    queries = [q for q in queries if q[0] is not None]
    assert sorted(map(tuple, ranked_search.ranked_documents(spark, odd).collect())) == expected(docs, queries)


@pytest.mark.parametrize(("postings", "terms"), [(1, 3), (10, 1_000_000), (500_000, 1)])
def test_odd_rows(spark, monkeypatch, postings, terms):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "SHARE", postings)
    monkeypatch.setattr(ranked_search, "TERMS", terms)
    docs = [(1, None), (2, ""), (3, " .,\n"), (4, "red fox, RED Fox; Élan élan"), (5, "red fox"), (5, "red fox"), (6, "red fox"),
            (7, "x1 x2_x3 fox\x00fox " * 300), (8, "漢字 fox ½"), (9, "blue"), (10, "the red")]
    docs += [(i, f"fox w{i} " + "hen " * (i % 7)) for i in range(20, 60)]
    queries = [(1, "Fox red fox"), (1, "blue BLUE"), (2, None), (3, "?"), (4, "absent"), (5, "Élan 漢字 x2"), (6, "hen the w33"), (7, "fox")]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*r, 1) for r in queries], "item_id long, text string, rank int")
    for best in (3, 10):
        found = ranked_search.search_documents(table, asked, best=best)
        assert sorted(map(tuple, found.collect())) == expected(docs, queries, best)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert ranked_search.search_documents(docs.where("doc_id > 1"), asked).collect() == []
    assert ranked_search.search_documents(docs, asked.where("item_id > 1")).collect() == []
    assert ranked_search.search_documents(docs, asked).first().rank == 1
