"""Token ids as files of length-delimited binary records with a separate offset index.

A record is the payload's length (8 bytes), a masked CRC-32 of those bytes, the payload and a masked CRC-32 of
the payload, all little-endian.  The payload is the document id (8 bytes), the bytes per token id (1 byte)
and the ids.  The index, a Parquet table, has one row per record with its file and offset, so readers can
fetch records in any order.  A file is only valid if the index names it: what a lost or repeated task
wrote is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import documents
from visitspark.session import scratch_path

END_ID = 1
# Words whose ids a worker process remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
INDEX = "id long, part int, file string, offset long, length long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and offset, so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(stream) -> bytes | None:
    """The next payload of a stream, None at its end; ValueError if a checksum doesn't match."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data = stream.read(size + 4)
    if len(data) < size + 4 or struct.unpack("<I", data[size:])[0] != masked_crc(data[:size]):
        raise ValueError("damaged record")
    return data[:size]


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins what a space or line feed parts.

    Each distinct word is encoded once and then remembered, as little-endian ids of ``width`` bytes.  Words
    of printable ASCII are cut into pieces here and each piece goes to the merge model alone, which
    is several times faster than the whole tokenizer; all other words go through the tokenizer.
    """

    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    PROBE = "It's", "O'CLOCK,", "a1-2b", "(x)...", "we'll", "''d", "Unremarkably"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # Tokenizers that cut or change words in another way take the general path for all of them.
        self.by_piece = [self._by_piece(w) for w in self.PROBE] == self._whole(list(self.PROBE))

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _whole(self, words: list[str]) -> list[bytes]:
        return [self._bytes(x.ids) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _by_piece(self, word: str) -> bytes:
        cut = self.PIECES.findall(word.lower())
        for piece in cut:
            if piece not in self.pieces:
                self.pieces[piece] = self._bytes([t.id for t in self.model.tokenize(piece)])
        return b"".join(map(self.pieces.__getitem__, cut))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if self.by_piece and text.isascii():
                text = text.lower()  # as the tokenizer does; fewer words to remember
            words = text.replace("\n", " ").split(" ")
            new = {w for w in words if w not in self.known}
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                self.pieces.clear()
                new = set(words)
            rest = []
            for word in new:
                if self.by_piece and word.isascii() and word.isprintable():
                    self.known[word] = self._by_piece(word)
                else:
                    rest.append(word)
            if rest:
                self.known.update(zip(rest, self._whole(rest)))
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from task to task."""
    return WordEncoder(path)


def write_records(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = END_ID) -> DataFrame:
    """Write every document's ids with ``end_id`` after them in ascending id order; returns the index.

    The files of ``folder``/data follow each other by ``part``; the index lies in ``folder``/index.  A null text
    counts as empty and has the end id only.  Rows without an id are left out, as a record is found by its
    id.  Rows repeated under one id are written one by one, in the order of their texts.  An empty table
    gives an empty index.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        store, path = fs.FileSystem.from_uri(f"{folder}/data")
        store.create_dir(path)
        name, offset, out = f"part-{part:06d}-{uuid.uuid4().hex}", 0, None
        try:
            for batch in batches:
                out = out or store.open_output_stream(f"{path}/{name}")
                ids, rows = batch.column("id").to_pylist(), []
                for doc, found in zip(ids, encoder.encode(batch.column("text").to_pylist())):
                    record = frame(struct.pack("<qB", doc, encoder.width) + found + end)
                    out.write(record)
                    rows.append({"id": doc, "part": part, "file": name, "offset": offset, "length": len(record),
                                 "n_tokens": len(found) // encoder.width + 1})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("id", pa.int64()), ("part", pa.int32()), ("file", pa.string()), ("offset", pa.int64()),
                    ("length", pa.int64()), ("n_tokens", pa.int64())]))
        finally:
            if out:
                out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (rows.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, INDEX).write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the files that ``index`` names, each from its start to its end, and check every record.

    Returns ``id``, ``start`` (ids in all records before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of
    the ids as little-endian 32-bit integers).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/data")
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                with store.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
                    while (payload := read_record(stream)) is not None:
                        doc, width = struct.unpack_from("<qB", payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=9)
                        rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "start", "n_tokens", "ids_crc32"])

    # One row per file; their order gives each file its first token's place.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    spread = max(1, files.count())
    return (files.repartitionByRange(spread, "part").select("file", "start")
            .mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long"))


def recorded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents as records, and what the files hold for each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = scratch_path(spark, "token-records")
    read = read_records(write_records(documents(spark, folder), target, tokenizer), target)
    return read.withColumnRenamed("id", "doc_id")
