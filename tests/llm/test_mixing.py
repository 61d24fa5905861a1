"""Source mixing: targets against repeated resharing, and what is taken against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from visitspark.llm import mixing


def targets(sizes: dict) -> dict:
    """Share by weight, cap what is above, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    done, left, free = {}, mixing.SHARE * sum(sizes.values()), set(names)
    while free:
        each = left / sum(weight[s] for s in free)
        over = {s for s in free if each * weight[s] > 2 * sizes[s]}
        if not over:
            return done | {s: each * weight[s] for s in free}
        done |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(done[s] for s in over)
        free -= over
    return done


def check(rows, out, slack):
    size = {i: len(re.findall(mixing.WORD, t or "")) for i, t, _ in rows}
    total = defaultdict(int)
    for i, _, s in rows:
        total[s] += size[i]
    want, taken = targets(total), defaultdict(int)
    assert sorted(r.doc_id for r in out) == sorted(i for i, _, _ in rows)
    source = {i: s for i, _, s in rows}
    for r in out:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[s])
        assert r.target == pytest.approx(want[s])
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == r.copies * r["size"]
        taken[s] += r.taken
    for s in total:
        assert abs(taken[s] - want[s]) <= slack * want[s] + 1, s


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in mixing.documents(spark, path).select("doc_id", "text", "source").collect()]
    first = mixing.mixed_documents(spark, path).collect()
    check(rows, first, 0.2)
    assert sorted(map(str, first)) == sorted(map(str, mixing.mixed_documents(spark, path).collect()))


def test_odd_rows_and_a_hot_source(spark):
    rows = [(i, "word " * (i % 7 + 1), "hot") for i in range(3000)]
    rows += [(3000 + i, "a b c\td", f"s{i % 5}") for i in range(400)]
    rows += [(4000, None, "empty"), (4001, "", "empty"), (4002, "one two", None), (4003, None, None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, target double")
    check(rows, mixing.mix_sources(docs).collect(), 0.02)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
