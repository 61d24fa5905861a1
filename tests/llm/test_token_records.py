"""Token records: what the files hold against encoding whole texts, and damage."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitspark.llm import token_records as tr
from visitspark.session import scratch_path

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")


def expected(rows):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    out, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_all_documents(spark, odd):
    rows = [tuple(r) for r in tr.documents(spark, odd).select("doc_id", "text").collect()]
    assert sorted(map(tuple, tr.recorded_documents(spark, odd).collect())) == expected(rows)


def test_odd_rows_and_index(spark):
    rows = [(3, None), (1, ""), (2, "A b\tc\x1cd é ́f <|endoftext|> it's 2024"), (2, "again"), (9, "ΑΣ x\r\n y" * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    folder = scratch_path(spark, "records-test")
    index = tr.write_records(docs, folder, PATH)
    assert sorted(map(tuple, tr.read_records(index, folder).collect())) == expected(rows)
    row = index.where("id = 9").first()
    store, path = tr.fs.FileSystem.from_uri(f"{folder}/data/{row.file}")
    with store.open_input_file(path) as f:
        f.seek(row.offset)
        assert len(tr.read_record(f)) == row.length - 16
    none = scratch_path(spark, "records-test")
    assert tr.read_records(tr.write_records(docs.where("doc_id > 9"), none, PATH), none).count() == 0


def test_damage_is_found():
    good = tr.frame(b"abc") + tr.frame(b"")
    stream = io.BytesIO(good)
    assert [tr.read_record(stream) for _ in range(3)] == [b"abc", b"", None]
    for i in range(len(tr.frame(b"abc"))):
        with pytest.raises(ValueError):
            tr.read_record(io.BytesIO(good[:i] + bytes([good[i] ^ 1]) + good[i + 1:]))
