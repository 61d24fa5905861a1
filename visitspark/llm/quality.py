"""Document quality from weak labels.

Several rules of thumb vote on each text: good, bad or no opinion.  How reliable each rule is, and with that how
likely a text is good, is estimated by expectation-maximisation from how the votes of all documents agree.
These likely labels train a linear scorer on hashed features of the words' shapes, which then scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.llm.texts import documents
from visitspark.operators.numbering import fits_broadcast, seeded_uniform
from visitspark.session import materialize

SIZE = 1 << 12
# The scorer is fitted on about this many documents; votes are counted over all.
SAMPLE = 20_000
# So many words' shapes are remembered, of words up to a length; text without spaces makes words of any length.
REMEMBERED = 500_000
SHORT = 64
PLAIN = frozenset(".,;:!?'\"()-")


class _Kinds(dict):
    """Each character's kind: ``a`` for letters, ``A`` for capitals, ``0`` for digits, else itself."""

    def __missing__(self, code: int) -> int:
        c = chr(code)
        self[code] = found = ord("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c)
        return found


KINDS = _Kinds()
RUNS = re.compile(r"(.)\1+", re.S)


def shape(word: str) -> str:
    """The kinds of a word's characters, runs of the same one as one."""
    return RUNS.sub(r"\1", word.translate(KINDS))


def votes(words: list[str], shapes: Counter, repeated: int) -> str:
    """One character for each rule: ``+`` good, ``-`` bad, ``0`` no opinion."""
    n = max(1, len(words))
    share = lambda test: sum(c for s, c in shapes.items() if test(s)) / n
    judge = lambda x, good, bad: "+" if x <= good else "-" if x >= bad else "0"
    ends = share(lambda s: s[-1] in ".!?")
    return "".join((
        judge(share(lambda s: any(c not in PLAIN and not c.isalnum() for c in s)), 0.05, 0.25),  # symbols
        judge(repeated / n, 0.03, 0.2),                                                          # repeated words
        judge(share(lambda s: not any(c.isalnum() for c in s)), 0.03, 0.2),                      # words without letters
        judge(share(lambda s: "0" in s), 0.1, 0.5),                                              # numbers
        judge(share(lambda s: s[0] == "A" and "a" not in s), 0.2, 0.6),                          # capitals
        "0" if len(words) < 30 else "+" if 0.01 <= ends <= 0.35 else "-",                        # sentences
        "-" if not words else "0"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, str] = {}
    for batch in batches:
        out: list[list] = [[], [], []]
        for text in batch.column("text"):
            words = (text.as_py() or "").split()
            counts = Counter(words)
            if len(known) + len(counts) > REMEMBERED:
                known.clear()
            shapes: Counter = Counter()
            for word, n in counts.items():
                if (s := known.get(word)) is None:
                    s = shape(word)
                    if len(word) <= SHORT:
                        known[word] = s
                shapes[s] += n
            repeated = sum(map(str.__eq__, words, words[1:]))
            hashed: Counter = Counter({0: repeated})
            for s, n in shapes.items():
                hashed[1 + zlib.crc32(s.encode("utf-8", "replace")) % (SIZE - 1)] += n
            out[0].append(votes(words, shapes, repeated))
            out[1].append(list(hashed))
            out[2].append([n / max(1, len(words)) for n in hashed.values()])
        yield pa.record_batch([batch.column("id"), pa.array(out[0], pa.string()), pa.array(out[1], pa.list_(pa.int32())),
                               pa.array(out[2], pa.list_(pa.float32()))], names=["id", "votes", "features", "shares"])


def label_patterns(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The likelihood of a good text for each pattern of votes, by expectation-maximisation.

    Bad texts are bad in different ways, so besides the good ones there is a class of bad texts for each rule.
    In each class a rule has a rate of each vote.  At first a text is of the class of the first rule that
    votes against it, or good; then the rates follow from the classes and the classes from the rates,
    until they settle.
    """
    if not counts:
        return {}
    cast = np.array([[("+", "0", "-").index(v) for v in p] for p in counts])
    n = np.array(list(counts.values()), float)
    rules = np.arange(cast.shape[1])
    against = cast == 2
    first = np.where(against.any(1), against.argmax(1) + 1, 0)
    belongs = np.eye(len(rules) + 1)[first] * 0.9 + 0.1 / (len(rules) + 1)
    for _ in range(rounds):
        logs = np.empty_like(belongs)
        for k in range(belongs.shape[1]):
            weight = n * belongs[:, k]
            rates = np.stack([(weight[:, None] * (cast == v)).sum(0) + 1 for v in range(3)], 1)
            rates /= rates.sum(1, keepdims=True)
            logs[:, k] = np.log(weight.sum() + 1) + np.log(rates[rules, cast]).sum(1)
        new = np.exp(logs - logs.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        settled = np.abs(new - belongs).max() < 1e-6
        belongs = new
        if settled:
            break
    return dict(zip(counts, map(float, belongs[:, 0])))


def fit_scorer(features: list, shares: list, labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic model, by gradient steps scaled for each feature."""
    weights, seen = np.zeros(SIZE + 1), np.full(SIZE + 1, 1e-8)
    if not len(labels):
        return weights
    row = np.repeat(np.arange(len(labels)), [len(f) for f in features])
    column, value = np.concatenate(features), np.concatenate(shares).astype(float)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.bincount(row, weights[column] * value, len(labels)) - weights[-1])) - labels
        slope = np.append(np.bincount(column, off[row] * value, SIZE), off.sum()) / len(labels) + 1e-5 * weights
        seen += slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE,
                  least: float = 0.5) -> DataFrame:
    """``id_col``, ``votes``, ``weak_label`` (likelihood of a good text by its votes), ``score`` (0 to 1) and ``keep``.

    ``keep`` is whether ``score`` reaches ``least``.  A null text counts as empty, and a text without words
    has score 0.  Repeated rows are scored one by one.  Other columns of ``docs`` are not read.  An
    empty table gives an empty result.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _features, f"id {dict(docs.dtypes)[id_col]}, votes string, features array<int>, shares array<float>"), "quality-features")
    # At most three votes for each of the seven rules.
    counts = {r["votes"]: r["n"] for r in rows.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    labels = label_patterns(counts)
    total = sum(counts.values())
    drawn = rows.where(seeded_uniform(F.col("id"), seed=5) * total < sample).select("votes", "features", "shares").toPandas()
    weights = fit_scorer(list(drawn["features"]), list(drawn["shares"]), drawn["votes"].map(labels).to_numpy(float))

    named = docs.sparkSession.createDataFrame(list(labels.items()), "votes string, weak_label double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [0.0 if v[-1] == "-" else float(1 / (1 + np.exp(-weights[-1] - weights[f] @ np.asarray(s))))
                     for v, f, s in zip(*(batch.column(c).to_pylist() for c in ("votes", "features", "shares")))]
            yield pa.record_batch([batch.column("id"), batch.column("votes"), pa.array(found, pa.float64())], names=["id", "votes", "score"])

    scored = rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, votes string, score double")
    return scored.join(F.broadcast(named) if fits_broadcast(named) else named, "votes").select(
        F.col("id").alias(id_col), "votes", "weak_label", "score", (F.col("score") >= least).alias("keep"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(documents(spark, folder))
