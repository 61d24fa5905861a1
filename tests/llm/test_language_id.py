"""Language prediction: accuracy on held-out documents and rows without language."""

from __future__ import annotations

import zlib

from visitspark.llm import language_id as li


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r for r in li.documents(spark, sf001).collect()}
    out = li.identified_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in out) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held_out and truth[r.doc_id].lang]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in held) >= 0.97 * len(held)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None),
            (5, "12 % 34 !", "de"), (6, "THE DOG", None), (6, "THE DOG", None), (7, "die Katze " * 30000, None), (8, "ж", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, lang_pred string")
    out = li.predict_languages(docs, li.fit_languages(docs)).collect()
    got = sorted((r.doc_id, r.lang_pred) for r in out)
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (7, "de"), (8, "de")]
    nothing = li.fit_languages(docs.where("lang = 'xx'"))
    assert {r.lang_pred for r in li.predict_languages(docs, nothing).collect()} == {"und"}


def test_more_languages_than_a_mask_has_bits():
    names = [f"l{i:03d}" for i in range(150)]
    words = {n: chr(0x4E00 + 9 * i) * 3 for i, n in enumerate(names)}
    filters = li.LanguageFilters({n: li.trigrams(w) for n, w in words.items()})
    assert [filters.predict(words[n])[0] for n in names] == names
