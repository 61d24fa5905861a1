"""Ranked lexical search over an index whose documents are grouped by length.

A document's score depends on its length only through an integer normaliser, so documents of equal normaliser
form a stratum, in which a term that occurs ``tf`` times always adds the same.  The index holds blocks of a
stratum's documents, with each term's postings ordered by ``tf``.  A search takes from each block's highest ``tf`` of
the query's terms a bound of the scores in it, visits the blocks in the order of their bounds, and leaves out
those that can't reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import documents
from visitspark.operators.numbering import fits_broadcast, hash_bucket
from visitspark.session import materialize

BEST = 10
# A block ends with the document that brings it to so many postings or documents.
POSTINGS = 500_000
DOCUMENTS = 1 << 16
# A stratum with more postings than this is divided among several tasks.
SHARE = 2_000_000
# Query terms, with repeats across queries, that are searched in one pass over the index.
TERMS = 100_000
# Blocks whose bounds are ordered before they are visited.
VISITED = 64
# Bytes of a term: digits, letters, and all that are part of a character beyond ASCII.
_TERM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
SPACED = bytes(c if c in _TERM else 32 for c in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(SPACED).split()


def count_terms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with terms: ``id``, ``n`` (terms with repeats), ``distinct``, ``terms`` (parted by spaces) and their ``tfs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id"), batch.column("text")):
                held = terms(text.as_py())
                if held:
                    found = Counter(held)
                    rows.append((doc.as_py(), len(held), len(found), b" ".join(found), np.fromiter(found.values(), np.int64).tobytes()))
            if rows:
                doc, n, distinct, words, tfs = zip(*rows)
                yield pa.record_batch([*(pa.array(x, pa.int64()) for x in (doc, n, distinct)), pa.array(words, pa.binary()),
                                       pa.array(tfs, pa.binary())], names=["id", "n", "distinct", "terms", "tfs"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        run, "id long, n long, distinct long, terms binary, tfs binary")


class _Open:
    """Documents of one stratum on their way into a block."""

    def __init__(self, m: int):
        self.m, self.ids, self.terms, self.tfs, self.counts = m, [], [], [], []

    def add(self, doc: int, words: bytes, tfs: bytes) -> None:
        held = words.split()
        self.ids.append(doc)
        self.terms.extend(held)
        self.counts.append(len(held))
        self.tfs.append(tfs)

    def full(self) -> bool:
        return len(self.terms) >= POSTINGS or len(self.ids) >= DOCUMENTS

    def close(self) -> dict:
        coded = pa.array(self.terms, pa.binary()).dictionary_encode()
        code, tf = coded.indices.to_numpy(), np.frombuffer(b"".join(self.tfs), np.int64)
        place = np.repeat(np.arange(len(self.ids)), self.counts)
        order = np.lexsort((-tf, code))
        return {"m": self.m, "ids": np.array(self.ids, np.int64).tobytes(),
                "terms": b" ".join(coded.dictionary.to_pylist()), "df": np.bincount(code).astype(np.int32).tobytes(),
                "tfs": tf[order].astype(np.int32).tobytes(), "places": place[order].astype(np.uint16).tobytes()}


BLOCKS = "m long, ids binary, terms binary, df binary, tfs binary, places binary"


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The index of all documents that have a term, and their number.

    Rows without an id are left out, as results name documents by id.  Repeated rows are documents of their own.
    """
    counted = materialize(count_terms(docs, id_col, text_col), "term-counts")
    total = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    number, length = int(total["docs"]), int(total["terms"] or 1)
    m = 25 + F.expr(f"(75 * n * {number}L) div {length}L")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for m, doc, words, tfs in zip(*(batch.column(c).to_pylist() for c in ("m", "id", "terms", "tfs"))):
                if block and (block.m != m or block.full()):
                    yield pa.RecordBatch.from_pylist([block.close()])
                    block = None
                block = block or _Open(m)
                block.add(doc, words, tfs)
        if block:
            yield pa.RecordBatch.from_pylist([block.close()])

    # Hashed strata spread the long documents over all tasks, where ranges would put them into the last one.
    counted = counted.withColumn("m", m)
    shares = materialize(counted.groupBy("m").agg((F.floor(F.sum("distinct") / SHARE) + 1).alias("shares")), "strata")
    placed = counted.join(F.broadcast(shares) if fits_broadcast(shares) else shares, "m").withColumn(
        "share", F.pmod(hash_bucket(F.col("id"), buckets=1 << 30), F.col("shares")))
    ordered = placed.repartition("m", "share").sortWithinPartitions("m", "share", "id")
    return materialize(ordered.select("m", "id", "terms", "tfs").mapInArrow(run, BLOCKS), "search-index"), number


def _find(wanted: pa.Array, held: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms a block has, and their places among its terms."""
    at = pc.index_in(wanted, value_set=pa.array(held.split(), pa.binary()))
    here = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
    return here, at.take(pa.array(here)).to_numpy()


def _frequencies(index: DataFrame, wanted: list[bytes]) -> np.ndarray:
    """In how many documents each wanted term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = pa.array(wanted, pa.binary()), np.zeros(len(wanted), np.int64)
        for batch in batches:
            for words, df in zip(batch.column("terms"), batch.column("df")):
                here, at = _find(held, words.as_py())
                total[here] += np.frombuffer(df.as_py(), np.int32)[at]
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["term", "df"])

    out = np.zeros(len(wanted), np.int64)
    for term, df in index.select("terms", "df").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


class _Block:
    """A block's postings of the wanted terms, each with what it adds for a term of weight 1."""

    def __init__(self, row: dict, wanted: pa.Array):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.here, at = _find(wanted, row["terms"])
        df = np.frombuffer(row["df"], np.int32)
        ends = np.cumsum(df, dtype=np.int64)
        tfs, places = np.frombuffer(row["tfs"], np.int32), np.frombuffer(row["places"], np.uint16)
        spans = [slice(e - n, e) for e, n in zip(ends[at].tolist(), df[at].tolist())]
        tfs = np.concatenate([tfs[:0], *(tfs[span] for span in spans)])
        self.places = np.concatenate([places[:0], *(places[span] for span in spans)])
        kinds = np.unique(tfs).astype(np.int64)
        impact = 10**9 * kinds // (1000 * kinds + 8 * row["m"])  # once for each tf of the stratum
        self.impact = impact.astype(np.int32)[np.searchsorted(kinds, tfs)]
        self.starts = np.concatenate(([0], np.cumsum(df[at], dtype=np.int64)))
        self.spans = dict(zip(self.here.tolist(), zip(self.starts.tolist(), self.starts[1:].tolist())))

    def greatest(self, terms: int) -> np.ndarray:
        """The greatest impact of each term; a term's postings start with its highest ``tf``."""
        most = np.zeros(terms, np.int64)
        most[self.here] = self.impact[self.starts[:-1]]
        return most

    def scores(self, query: list[tuple[int, int]]) -> np.ndarray:
        total = np.zeros(len(self.ids), np.int64)
        for term, weight in query:
            if term in self.spans:
                span = slice(*self.spans[term])
                total[self.places[span]] += np.multiply(self.impact[span], weight, dtype=np.int64)
        return total


def _search(index: DataFrame, queries: list[tuple[int, Counter]], number: int, best: int) -> DataFrame:
    """The best documents of each task for each of the numbered queries."""
    wanted = sorted(set().union(*(q for _, q in queries)))
    numbered = {t: i for i, t in enumerate(wanted)}
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1))) for df in _frequencies(index, wanted).tolist()],
                       np.int64)
    asked = [[(numbered[t], int(weights[numbered[t]]) * n) for t, n in q.items()] for _, q in queries]
    pair_term = np.array([numbered[t] for _, q in queries for t in q], np.int64)
    pair_weight = np.array([weight for query in asked for _, weight in query], np.int64)
    starts = np.cumsum([0] + [len(q) for _, q in queries[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.array(wanted, pa.binary())
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        least = np.ones(len(queries), np.int64)  # what a score must reach to be among the best
        for rows in (batch.slice(at, VISITED) for batch in batches for at in range(0, batch.num_rows, VISITED)):
            blocks = [_Block(rows.slice(i, 1).to_pylist()[0], held) for i in range(rows.num_rows)]
            bounds = np.stack([np.add.reduceat(b.greatest(len(wanted))[pair_term] * pair_weight, starts) for b in blocks])
            for q, order in enumerate(np.argsort(-bounds, axis=0).T):
                for i in order:
                    if bounds[i, q] < least[q]:
                        break
                    scores = blocks[i].scores(asked[q])
                    at = np.flatnonzero(scores >= least[q])
                    if len(at):
                        score = np.concatenate((top[q][0], scores[at]))
                        doc = np.concatenate((top[q][1], blocks[i].ids[at]))
                        first = np.lexsort((doc, -score))[:best]
                        top[q] = score[first], doc[first]
                        if len(first) == best:
                            least[q] = max(1, score[first[-1]])
        for q, (score, doc) in enumerate(top):
            if len(doc):
                yield pa.record_batch([pa.array([queries[q][0]] * len(doc), pa.int64()), pa.array(doc), pa.array(score)],
                                      names=["query", "id", "score"])

    return index.mapInArrow(run, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_id: str = "item_id", query_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``query_id``, ``rank``, ``id_col`` and ``score``.

    A term adds its weight, which falls with the number of documents that hold it, times an impact that grows
    with its occurrences and falls with the document's length.  Terms that a query repeats count each
    time.  Equal scores are ranked by ascending id.  Documents with score 0 aren't returned.

    Null and empty texts hold no term: such documents are never found, and such queries find nothing.  Ids are
    integers; documents and queries without an id are left out.  Repeated documents are ranked one by one,
    and so are the documents of repeated queries.  Other columns are not read.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    index, number = index_documents(docs, id_col, text_col)
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text"))
    asked = materialize(count_terms(asked, "id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    found, held, size = [], [], 0

    def search() -> None:
        found.append(materialize(_search(index, held, number, best), "found-documents"))

    # Each pass over the index takes as many queries as a task can hold.
    for row in asked.select("query", "terms", "tfs").toLocalIterator():
        words = bytes(row["terms"]).split()
        if held and size + len(words) > TERMS:
            search()
            held, size = [], 0
        held.append((row["query"], Counter(dict(zip(words, np.frombuffer(row["tfs"], np.int64).tolist())))))
        size += len(words)
    if held:
        search()
    every = spark.createDataFrame([], "query long, id long, score long")
    for part in found:
        every = every.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = every.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(asked.select("query", F.col("id").alias("_item")), "query").select(
        F.col("_item").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
