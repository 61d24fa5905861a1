"""Vector codes against a version that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math

import pytest

from visitspark.llm import vector_codes


def expected(rows, parts=4, entries=256, rounds=4):
    """Plain Python over (id, vector, label): codes, errors, errors by label and the codebooks' digest."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0], r[1]))
    width = -(-max((len(v) for _, v, _ in kept), default=1) // parts) * parts
    span = width // parts
    whole = [[math.floor(1024 * x) for x in v] + [0] * (width - len(v)) for _, v, _ in kept]
    cut = [[v[p * span:(p + 1) * span] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, group in groups.items():
                book[i] = [sum(x) // len(group) for x in zip(*group)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(e for e, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors))


def test_all_vectors(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_codes.compressed_vectors(spark, odd).collect())) == expected(rows)


@pytest.mark.parametrize("entries", [2, 5, 256])
def test_odd_rows(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 3)
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 0.1, 0.2, 0.3], 1), (2, None, 1), (3, [nan, 0.0, 0.0, 0.0], None), (4, [inf], 1), (5, [0.1, None], 2),
            (6, [], None), (7, [0.5, -0.5, 0.1, 0.2, 0.3], 1), (7, [0.5, -0.5, 0.1, 0.2, 0.3], 1), (8, [1e6] * 8, 2), (9, [-1e6], None),
            (10, [3e3, -0.0001, 0.0, 7.0], 3), (11, [0.5, -0.5, 0.1, 0.3, 0.3], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress_vectors(table, entries=entries)
    plain = expected(rows, entries=entries)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [r[:3] for r in plain]
    assert hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest() == plain[0][4]


def test_empty_table(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress_vectors(table)
    assert codes.collect() == [] and books.size == 0
