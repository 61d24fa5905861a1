"""Token vectors against a plain factorisation with NumPy."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np

from visitspark.operators.token_vectors import learn_vectors

SCHEMA = "tokens array<string>"


def _plain_products(sentences, size, min_count):
    """Inner products of all token vectors, from the eigenvectors of the whole association matrix."""
    rows = [set(s) - {None} for s in sentences if s]
    seen = Counter(t for r in rows for t in r)
    vocab = sorted(t for t, n in seen.items() if n >= min_count)
    place = {t: i for i, t in enumerate(vocab)}
    n = np.zeros((len(vocab), len(vocab)))
    for r in rows:
        for a, b in permutations([place[t] for t in r if t in place], 2):
            n[a, b] += 1
    with np.errstate(divide="ignore"):
        m = np.maximum(np.log(n * n.sum() / np.outer(n.sum(1), n.sum(1))), 0)
    values, axes = np.linalg.eigh(m)
    top = np.argsort(-abs(values))[:size]
    return vocab, (axes[:, top] * abs(values[top])) @ axes[:, top].T


def test_vectors_factorise_the_association(spark):
    rng = np.random.default_rng(4)
    sentences = []
    for _ in range(600):  # the country mostly decides city and language
        c = int(rng.integers(0, 6))
        city = f"city {c}.{rng.integers(0, 2)}" if rng.random() < 0.9 else f"city {rng.integers(0, 6)}.0"
        sentences.append([f"country {c}", city, f"language {c // 2}", f"browser {rng.integers(0, 3)}"])
    sentences += [["country 1", "rare"], ["country 1", None, "country 1"], [], None]
    got = {r["token"]: r["vector"] for r in learn_vectors(
        spark.createDataFrame([(s,) for s in sentences], SCHEMA), 3, steps=12).collect()}
    vocab, expected = _plain_products(sentences, 3, 5)
    assert sorted(got) == vocab
    vectors = np.array([got[t] for t in vocab])
    assert vectors.shape == (len(vocab), 3)
    np.testing.assert_allclose(vectors @ vectors.T, expected, atol=0.02)


def test_components_beyond_the_rank_are_zero(spark):
    sentences = [(["a", "b"],)] * 6 + [(["c", "d"],)] * 6
    got = {r["token"]: np.array(r["vector"]) for r in learn_vectors(spark.createDataFrame(sentences, SCHEMA), 7).collect()}
    assert set(got) == set("abcd") and all(len(v) == 7 and np.isfinite(v).all() for v in got.values())
    assert all(np.allclose(v[4:], 0) for v in got.values())


def test_no_pairs_give_no_vectors(spark):
    for rows in [], [(None,), ([],), (["a"],), (["a", "a"],)] * 9:
        assert learn_vectors(spark.createDataFrame(rows, SCHEMA), 3).collect() == []
