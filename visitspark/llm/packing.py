"""Packing documents into token sequences of a fixed size, with as little room left over as possible.

Only how many pieces there are of each length matters for a good packing, and there are no more lengths than a
sequence has tokens.  So sequences are planned from these counts: the longest piece left is completed by one, two
or three pieces whose lengths fill the gap exactly, found in an index of the sums that the lengths left can
give.  Only if there are none does the piece that fits best go in, and what is still open is looked up again.  A
planned sequence is repeated for as long as the counts allow.  Spark then numbers the pieces of each length, and a
piece's number tells its sequence and its place there.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import documents
from visitspark.llm.token_records import word_encoder
from visitspark.operators.numbering import fits_broadcast, hash_bucket
from visitspark.session import materialize

SIZE = 2048
END_ID = 0
# The pieces of one length are numbered in this many parts, so that no task holds them all.
PARTS = 256


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                  end_id: int = END_ID) -> DataFrame:
    """The token ids of all documents in pieces of at most ``size``; only longer documents are cut.

    Returns ``key`` (unique), ``id_col``, ``piece``, ``start``, ``length``, ``ids`` (little-endian, 2 or 4 bytes each) and
    ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers).  ``end_id`` follows each document, so a null or
    empty text gives a piece with that id only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = np.dtype(f"<u{encoder.width}")
        end, step = np.array([end_id], kind).tobytes(), size * encoder.width
        for batch in batches:
            rows, at = [], []
            for i, found in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids = found + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    crc = zlib.crc32(np.frombuffer(part, kind).astype("<u4").tobytes())
                    at.append(i)
                    rows.append((piece, start // encoder.width, len(part) // encoder.width, part, crc))
            if rows:
                piece, start, length, ids, crc = zip(*rows)
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(crc, pa.int64())],
                    names=[id_col, "piece", "start", "length", "ids", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['id']}, piece int, start long, length long, ids binary, ids_crc32 long")
    return materialize(pieces.withColumn("key", F.monotonically_increasing_id()), "document-pieces")


class LengthSums:
    """How many pieces of each length are left, and which sums two of them can give."""

    def __init__(self, counts: Mapping[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.pairs = np.zeros(2 * size + 1, np.int64)  # pairs of lengths by their sum
        for length in np.flatnonzero(self.left):
            self.pairs[length + np.flatnonzero(self.left[:length + 1])] += 1

    def take(self, used: Mapping[int, int], times: int) -> None:
        for length, n in used.items():
            self.left[length] -= n * times
            if not self.left[length]:
                self.pairs[length + np.flatnonzero(self.left)] -= 1
                self.pairs[2 * length] -= 1

    def pair(self, total: int, free: np.ndarray) -> list[int]:
        """Two free pieces of this total length, the longer one as long as possible."""
        if total < 2 or not self.pairs[total]:
            return []
        longer = np.arange(-(-total // 2), min(total, len(free)))
        enough = (free[longer] > 0) & (free[total - longer] > (2 * longer == total))
        found = longer[enough]
        return [int(found[-1]), total - int(found[-1])] if len(found) else []

    def exactly(self, gap: int, free: np.ndarray) -> list[int]:
        """One, two or three free pieces that fill the gap, if there are any."""
        if free[gap]:
            return [gap]
        if pair := self.pair(gap, free):
            return pair
        # A triple is its longest piece and a pair that has the rest as its sum.
        longest = np.arange(gap - 2, -(-gap // 3) - 1, -1)
        for length in longest[(free[longest] > 0) & (self.pairs[gap - longest] > 0)].tolist():
            free[length] -= 1
            pair = self.pair(gap - length, free)
            free[length] += 1
            if pair:
                return [length, *pair]
        return []


def plan_sequences(counts: Mapping[int, int], size: int = SIZE) -> list[tuple[Counter, int]]:
    """Sequences for ``counts`` pieces by length: the lengths in a sequence, and how many such sequences there are.

    Each step uses up the pieces of a length or leaves fewer than a sequence takes, so there are a few thousand steps
    at most for a ``size`` of 2048, however many pieces there are.
    """
    sums, plan = LengthSums(counts, size), []
    while len(lengths := np.flatnonzero(sums.left)):
        free, used, gap = sums.left.copy(), Counter(), size
        while gap:
            fitting = lengths[:np.searchsorted(lengths, gap, "right")]
            fitting = fitting[free[fitting] > 0]
            if not len(fitting):
                break
            longest = int(fitting[-1])
            if used and gap <= 3 * longest and (exact := sums.exactly(gap, free)):
                used.update(exact)
                break
            # Three pieces can't fill a wider gap, so all but the last three go in at once.
            n = max(1, min(int(free[longest]), gap // longest - 3))
            used[longest] += n
            free[longest] -= n
            gap -= n * longest
        times = min(int(sums.left[length]) // n for length, n in used.items())
        sums.take(used, times)
        plan.append((used, times))
    return plan


def place_pieces(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``size`` tokens.

    ``pieces`` has a unique ``key`` and a ``length`` from 1 to ``size``.  The pieces of a sequence follow each other without
    gaps from 0.  An empty table gives an empty result.
    """
    placed = pieces.withColumn("_part", hash_bucket(F.col("key"), buckets=PARTS))
    cells = materialize(placed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # By length and first number: the sequences that take the pieces from that number on.
    taken, rows, first = Counter(), [], 0
    for used, times in plan_sequences(counts, size):
        offset = 0
        for length, n in used.items():
            rows.append((length << 48 | taken[length], taken[length], first, n, offset))
            taken[length] += n * times
            offset += n * length
        first += times
    held, names = np.array(sorted(rows), np.int64).reshape(-1, 5).T, pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, lowest, sequence, per, offset = held
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            at = np.searchsorted(starts, length << 48 | number, "right") - 1
            turn = number - lowest[at]
            columns = [batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(sequence[at] + turn // per[at]), pa.array(offset[at] + turn % per[at] * length)],
                                  names=[*names, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    side = F.broadcast(starts) if fits_broadcast(starts) else starts
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("key"))
    numbered = placed.withColumn("_within", within).join(side, ["length", "_part"]).withColumn(
        "_number", F.col("_start") + F.col("_within") - 1)
    kinds = [f"`{c}` {k}" for c, k in pieces.dtypes]
    return numbered.select(*names, "_number").mapInArrow(run, ", ".join([*kinds, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                   end_id: int = END_ID) -> tuple[DataFrame, DataFrame]:
    """The places of all pieces of all documents, and the pieces with their token ids, both with ``key``.

    A null text counts as empty and takes one place, for ``end_id``.  Repeated rows, and rows without an id, are packed one
    by one.  Other columns are not read.  An empty table gives empty results.
    """
    pieces = cut_documents(docs, tokenizer, id_col, text_col, size, end_id)
    return place_pieces(pieces.drop("ids"), size), pieces


def packed_sequences(places: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the token ids of each sequence as bytes, ready for training."""
    held = places.select("key", "sequence_id", "offset").join(pieces.select("key", "ids"), "key")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most as many as a sequence has tokens
    return held.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of all documents lies in sequences of 2048 tokens."""
    places, _ = pack_documents(documents(spark, folder),
                               tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return places.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
