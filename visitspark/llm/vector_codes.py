"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Components become integers first, and integers repeat.  So vectors are kept in blocks that have, for each
dimension, a dictionary of the distinct values and a code per vector.  To compare a block with a codebook, the
squared difference of every distinct value to every entry is tabulated once per dimension; the distances
of all vectors are then gathered from these tables by code and added up.  A dictionary has at most as many values
as its block has vectors, whatever the data hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.operators.numbering import fits_broadcast
from visitspark.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Vectors in a block, and in the slice of a block whose distances are held at once.
BLOCK = 8192
SLICE = 512
# Integers are held within this bound, so that sums over a task fit in 64 bits.
LARGEST = 1 << 40
LONG_MAX = (1 << 63) - 1


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has finite components only."""
    broken = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~broken)


def _integers(vectors: list, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of integers; zeros follow the components of a shorter vector."""
    out = np.zeros((len(vectors), width), np.float64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    with np.errstate(over="ignore"):
        return np.clip(np.floor(out * scale), -LARGEST, LARGEST).astype(np.int64)


def write_blocks(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Vectors in blocks: ``ids``, ``labels``, and by dimension the sizes of the dictionaries, their values and the codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = _integers(part.column("vector").to_numpy(zero_copy_only=False), width, scale)
                pairs = [np.unique(column, return_inverse=True) for column in rows.T]
                held = [pa.array([np.array([len(v) for v, _ in pairs], np.int32).tobytes()]),
                        pa.array([b"".join(v.tobytes() for v, _ in pairs)]),
                        pa.array([b"".join(c.astype(np.uint16).tobytes() for _, c in pairs)])]
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()),
                                                  pa.concat_arrays([part.column(c)])) for c in ("id", "label")]
                yield pa.record_batch([*lists, *held], names=["ids", "labels", "sizes", "values", "codes"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = dict(rows.dtypes)
    return materialize(rows.mapInArrow(run, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, "
                                            "sizes binary, values binary, codes binary"), "vector-blocks")


class Block:
    """The dictionaries and codes of one row of the block table."""

    def __init__(self, sizes: bytes, values: bytes, codes: bytes):
        ends = np.cumsum(np.frombuffer(sizes, np.int32))
        self.values = np.split(np.frombuffer(values, np.int64), ends[:-1])
        self.codes = np.frombuffer(codes, np.uint16).reshape(len(self.values), -1)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector and part: the nearest entry (the first of equally near ones) and its squared distance."""
        parts, _, span = codebooks.shape
        n = self.codes.shape[1]
        found, error = np.empty((n, parts), np.int64), np.empty((n, parts), object)
        for part, entries in enumerate(codebooks):
            dims = range(part * span, (part + 1) * span)
            most = max(int(np.abs(self.values[d]).max()) for d in dims) + int(np.abs(entries).max())
            # The narrowest integers that hold every distance; Python's own for values out of all proportion.
            kind = next((k for k, bits in ((np.int32, 31), (np.int64, 63)) if span * most * most < 1 << bits), object)
            tables = [(self.values[d].astype(kind)[:, None] - entries[:, d - dims.start].astype(kind)) ** 2 for d in dims]
            for at in range(0, n, SLICE):
                here = slice(at, min(at + SLICE, n))
                total = tables[0][self.codes[dims.start, here]]
                for table, d in zip(tables[1:], dims[1:]):
                    total += table[self.codes[d, here]]
                best = total.argmin(axis=1)
                found[here, part] = best
                error[here, part] = total[np.arange(len(best)), best]
        return found, error.sum(axis=1)

    def sums(self, found: np.ndarray, entries: int) -> Iterator[tuple[int, np.ndarray]]:
        """By dimension, the sum of the values of the vectors with each entry."""
        span = len(self.values) // found.shape[1]
        for d, (values, codes) in enumerate(zip(self.values, self.codes)):
            total = np.zeros(entries, np.int64)
            np.add.at(total, found[:, d // span], values[codes])
            yield d, total


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for row in zip(*(batch.column(c).to_pylist() for c in ("sizes", "values", "codes"))):
        yield Block(*row)


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry replaced by the mean of its parts, rounded down."""
    parts, entries, span = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((parts, entries, span), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for block in _blocks(batch):
                found, _ = block.nearest(codebooks)
                for part in range(parts):
                    used[part] += np.bincount(found[:, part], minlength=entries)
                for d, sums in block.sums(found, entries):
                    total[d // span, :, d % span] += sums
        cells = np.flatnonzero(np.repeat(used.ravel(), span))
        yield pa.record_batch([pa.array(cells), pa.array(total.ravel()[cells]), pa.array(used.ravel()[cells // span])],
                              names=["cell", "total", "n"])

    # One row per component of the codebooks reaches the driver, however many vectors there are.
    sums = (blocks.select("sizes", "values", "codes").mapInArrow(run, "cell long, total long, n long")
            .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = codebooks.copy().ravel()
    for cell, total, n in sums.collect():
        moved[cell] = int(total) // n
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks: an array by part, entry and place in the part.

    The codes have ``id_col``, ``label_col``, ``code`` (two hex digits per part) and ``error`` (squared distance
    to the entries, in steps of 1/``scale``).  The codebooks start as the ``entries`` vectors with the smallest ids
    (all, if fewer; at most 256) and move to the means of their parts ``rounds`` times.

    Vectors that are null or hold null or non-finite components are left out.  Where lengths differ or ``parts``
    doesn't divide them, zeros are added at the end.  Repeated rows are coded one by one.  Components beyond
    2^40 / ``scale`` count as that bound, and errors beyond 2^63 - 1 as that.  Other columns are not read.
    An empty table gives no codes and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits: entries must be 1 to 256")
    kept = usable(vectors, vector_col)
    longest = kept.agg(F.max(F.size(vector_col))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = [r[0] for r in kept.orderBy(id_col, vector_col).limit(entries).select(vector_col).collect()]
    codebooks = _integers(first, width, scale).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    blocks = write_blocks(kept, width, scale, id_col, vector_col, label_col)
    for _ in range(rounds if first else 0):
        codebooks = _moved(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(_blocks(batch)):
                found, error = block.nearest(codebooks)
                digits = found.astype(np.uint8).tobytes().hex()
                code = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([batch.column("ids")[i].values, batch.column("labels")[i].values, pa.array(code),
                                       pa.array([min(int(e), LONG_MAX) for e in error], pa.int64())],
                                      names=[id_col, label_col, "code", "error"])

    kinds = dict(kept.dtypes)
    codes = blocks.mapInArrow(run, f"`{id_col}` {kinds[id_col]}, `{label_col}` {kinds[label_col]}, code string, error long")
    return codes, codebooks


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors by label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = materialize(codes, "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONG_MAX)).cast("long")
    labels = materialize(codes.groupBy(F.col("label").alias("_label")).agg(total.alias("label_error")), "label-errors")
    side = F.broadcast(labels) if fits_broadcast(labels) else labels
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(side, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
