"""Language identification with n-gram filters that hold a bit per language.

A Bloom filter is kept in which every slot is a bitmask over the languages, so one look-up of a letter
trigram returns all languages that have it.  Counting each language's bits over a text gives the share
of its trigrams that the language knows; that share is corrected for what the filter returns falsely.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import documents
from visitspark.operators.numbering import fits_broadcast, seeded_uniform

UNKNOWN = "und"
SLOTS = 1 << 18
HASHES = 3
# Training reads at most about this many documents of each language, and keeps so many trigrams.
SAMPLE = 4000
GRAMS = 20_000
# A trigram belongs to a language that uses it at least this often, against the language that uses it most.
LEAST_SHARE = 0.1
LEAST_SCORE = 0.2


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint32)


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the letter trigrams of a lower-cased text; word ends count as a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[np.concatenate(([0], codes, [0]))].astype(np.uint64)
    hashed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashed ^= codes[2:] * np.uint64(0x165667B19E3779F9)
    hashed = hashed[codes[1:-1] > 0]
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    return hashed ^ (hashed >> np.uint64(29))


def _slots(hashed: np.ndarray) -> list[np.ndarray]:
    return [(hashed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1) for i in range(HASHES)]


class LanguageFilters:
    """The filters of all languages: ``masks[slot, i]`` has the bits of languages 64 i to 64 i + 63."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.masks = np.zeros((SLOTS, max(1, -(-len(grams) // 64))), np.uint64)
        for i, name in enumerate(self.languages):
            for slots in _slots(grams[name]):
                self.masks[slots, i // 64] |= np.uint64(1 << i % 64)
        filled = [self._bit(self.masks, i).mean() for i in range(len(grams))]
        self.false_rate = np.array(filled) ** HASHES

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that knows most of the text's trigrams, and the share that it knows."""
        hashed = trigrams(text)
        if not len(hashed) or not self.languages:
            return UNKNOWN, 0.0
        first, *others = _slots(hashed)
        found = self.masks[first]
        for slots in others:
            found &= self.masks[slots]
        known = np.array([self._bit(found, i).mean() for i in range(len(self.languages))])
        known = np.clip((known - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9), 0, 1)
        best = int(known.argmax())
        return self.languages[best], float(known[best])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts of a batch have each trigram."""
    for batch in batches:
        by: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by.setdefault(lang, []).append(trigrams(text))
        for lang, found in by.items():
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                   pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample: int = SAMPLE, grams: int = GRAMS) -> LanguageFilters:
    """Learn the filters from labelled texts.

    Rows without a language or a text are passed over.  Of each language about ``sample`` documents are
    read, picked by a hash of the id, and the ``grams`` most frequent trigrams are kept, so what
    reaches the driver is bounded by the number of languages.  A table without labelled rows gives filters
    that predict ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    drawn = rows.join(F.broadcast(counts) if fits_broadcast(counts) else counts, "lang").where(
        seeded_uniform(F.col("id"), seed=3) * F.col("docs") < sample)
    counted = (drawn.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= grams).toPandas()
    if top.empty:
        return LanguageFilters({})
    top["share"] = top["n"] / top.groupby("lang")["n"].transform("sum")
    own = top[top["share"] >= LEAST_SHARE * top.groupby("gram")["share"].transform("max")]
    return LanguageFilters({lang: g["gram"].to_numpy(np.int64).view(np.uint64) for lang, g in own.groupby("lang")})


def predict_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text",
                      carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``carried`` columns with ``lang_pred`` and ``score``, the share of trigrams that the language knows.

    A text that is null or has no letter is ``und`` with score 0.  Of languages with the same share the
    first in code-point order is taken.  Repeated rows are predicted one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.predict(t.as_py()) for t in batch.column("_text")]
            kept = [batch.column(c) for c in carried]
            yield pa.record_batch([*kept, pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())], names=[*carried, "lang_pred", "score"])

    rows = docs.select(*carried, F.col(text_col).alias("_text"))
    kinds = [f"`{c}` {k}" for c, k in docs.select(*carried).dtypes]
    return rows.mapInArrow(run, ", ".join([*kinds, "lang_pred string", "score double"]))


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents; a quarter of them is held out from the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, folder).withColumn("held_out", held_out)
    filters = fit_languages(docs.where("NOT held_out"))
    return predict_languages(docs, filters, carried=("doc_id", "held_out"))
