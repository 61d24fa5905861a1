"""Quality scores against labelled documents, and rows without words."""

from __future__ import annotations

from visitspark.llm import quality


def test_labelled_documents(spark, sf001):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    out = quality.scored_documents(spark, sf001).collect()
    assert len(out) == quality.documents(spark, sf001).count()
    right = [r.keep == (truth[r.doc_id] == 1) for r in out if r.doc_id in truth]
    assert sum(right) >= 0.95 * len(right)


def test_labels_follow_the_votes_that_go_together():
    """Bad texts of two kinds are told from good ones, and a stray vote is outweighed."""
    counts = {"++++": 900, "--++": 60, "++--": 60, "+++0": 40, "-+++": 2}
    found = quality.label_patterns(counts)
    assert found["++++"] > 0.9 and found["+++0"] > 0.9 and found["--++"] < 0.1 and found["++--"] < 0.1
    assert quality.label_patterns({}) == {}


def test_odd_rows(spark):
    good = "The old house stood near the river, and nobody had lived there for years. " * 4
    rows = [(1, None), (2, ""), (3, good), (3, good), (4, "x" * 200000), (5, "% % " * 90)]
    docs = spark.createDataFrame([(*r, "v") for r in rows], "doc_id long, text string, votes string")
    out = sorted((r.doc_id, r.score) for r in quality.score_quality(docs).collect())
    assert [i for i, _ in out] == [1, 2, 3, 3, 4, 5]
    assert out[0][1] == out[1][1] == 0.0 and out[2][1] > out[5][1]
    assert quality.score_quality(docs.where("doc_id > 9")).count() == 0


def test_words_of_any_length_count_whole(spark):
    """Text without spaces is one word; what comes late in it counts for votes and score."""
    start = "a" * 100
    docs = spark.createDataFrame([(1, start), (2, start + "7%" * 100), (3, start + "b")], "doc_id long, text string")
    votes = {r.doc_id: r.votes for r in quality.score_quality(docs).collect()}
    assert votes[1] == votes[3] and votes[2][0] == votes[2][3] == "-" and votes[1][0] == votes[1][3] == "+"
    assert quality.shape(start + ".") == "a."
