"""Byte-level BPE encoding and decoding.

Texts are cut into words by the vocabulary's pattern.  A word starts as its bytes; the neighbouring pair
with the least rank is merged, over and over, until no pair has a rank.  Worker processes remember the words that they
have merged, so a word costs its merges once and not at every occurrence.  Decoding concatenates the tokens' bytes.

In the vocabulary table, bytes are written as Latin-1 characters, one for each byte.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.llm.texts import bind, documents

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words whose ids a worker process remembers, some 200 bytes each; beyond that it starts anew.
REMEMBERED = 150_000
# Texts whose ids are in memory at a time.
TEXTS = 500
# Words of more bytes are merged with a heap, which takes longer for short words but not quadratic time for long ones.
LONG = 64


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """(``token``, ``rank``) of a rank file: a line has a token in Base64 and its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return spark.createDataFrame([(base64.b64decode(t).decode("latin-1"), int(r)) for t, r in pairs], "token string, rank int")


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word: fold the pair with the least rank until none is left."""
    none = 1 << 62
    pieces = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (rank := min(pairs)) < none:
        at = pairs.index(rank)  # of equal ranks the first pair is merged
        pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(pieces[at - 1] + pieces[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(pieces[at] + pieces[at + 1], none)
    return [ranks[p] for p in pieces]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merge_short``, with the pairs in a heap and the pieces linked to their neighbours."""
    n = len(word)
    pieces: list[bytes | None] = [word[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if pieces[i] is None or j >= n or pieces[i] + pieces[j] != pair:
            continue  # one of the two was merged with another piece since
        pieces[i], pieces[j], after[i] = pair, None, after[j]
        if after[i] < n:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n and (new := pieces[left] + pieces[after[left]]) in ranks:
                heapq.heappush(heap, (ranks[new], left, new))
    return [ranks[p] for p in pieces if p is not None]


class WordMerger:
    """Token ids of texts; each distinct word is merged once and then remembered."""

    def __init__(self, vocabulary: tuple[tuple[bytes, int], ...], pattern: str, remembered: int):
        self.ranks, self.cut, self.remembered = dict(vocabulary), regex.compile(pattern), remembered
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        words = self.cut.findall(text)
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = set(words)
        for word in new:
            data = word.encode("utf-8", "surrogatepass")
            ids = (merge_long if len(data) > LONG else merge_short)(data, self.ranks)
            self.known[word] = np.array(ids, np.int32).tobytes()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_merger(vocabulary: tuple[tuple[bytes, int], ...], pattern: str, remembered: int) -> WordMerger:
    """The merger of this worker process, which keeps its words from task to task."""
    return WordMerger(vocabulary, pattern, remembered)


def encode_documents(docs: DataFrame, ranks: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     pattern: str = PATTERN, remembered: int = REMEMBERED) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of every whole text.

    ``ranks`` has every single byte; it is as large as the vocabulary and goes to every task.  No text is taken for a
    special token.  A null or empty text has no ids.  ``remembered`` changes the speed, not the result.  Repeated rows
    are encoded one by one, and other columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    vocabulary = tuple((r["token"].encode("latin-1"), r["rank"]) for r in ranks.toLocalIterator())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = word_merger(vocabulary, pattern, remembered)
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            found = [merger.encode(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), ids)], names=[id_col, "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['id']}, ids array<int>")


def decode_ids(ids: Column, ranks: DataFrame) -> Column:
    """The bytes of a list of token ids: their tokens, one after another."""
    held = {r["rank"]: r["token"] for r in ranks.toLocalIterator()}
    tokens = F.from_json(F.lit(json.dumps([held.get(i) for i in range(max(held, default=0) + 1)])), "array<string>")
    text = bind(F.struct(ids.alias("ids"), tokens.alias("tokens")),
                lambda x: F.array_join(F.transform(x["ids"], lambda i: F.get(x["tokens"], i)), ""))
    return F.encode(text, "ISO-8859-1")


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of all documents and the bytes that they decode to, as digests."""
    return digests(documents(spark, folder), ranks_path)


def digests(docs: DataFrame, ranks_path: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """Per document the number of token ids and the SHA-256 of the ids and of the decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(docs.sparkSession, path)
    encoded = encode_documents(docs, ranks, remembered=remembered)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
