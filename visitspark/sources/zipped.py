"""Read CSV files and CSV members of zip archives as a Spark data source.

Archives are listed on the driver (only their central directories are read);
each archive member, or each plain ``.csv`` file, becomes one input partition
that an executor streams through Python's ``zipfile`` and ``csv`` modules, so
no file passes through the driver.  Every column is text.  ``skip`` drops
preamble lines before the header (report exports carry six).  A zip member
cannot be split, so callers should ``repartition`` after reading large members.

Register once per session with ``register(spark)``, then::

    spark.read.format("zipped_csv").option("path", folder).load()

Options: ``path`` (a folder of ``.zip`` files or one archive), ``member`` (a
glob for member names, default ``*.csv``), ``skip`` (lines before the header),
``header`` (default true).
"""

from __future__ import annotations

import csv
import fnmatch
import io
import os
import zipfile

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith((".zip", ".csv")))
    return [path]


def _members(path: str, pattern: str) -> list[tuple[str, str | None]]:
    """(file, member) pairs; plain CSV files have no member."""
    out: list[tuple[str, str | None]] = []
    for name in _files(path):
        if name.endswith(".zip"):
            with zipfile.ZipFile(name) as zf:
                out += [(name, n) for n in zf.namelist() if fnmatch.fnmatch(n, pattern)]
        elif fnmatch.fnmatch(os.path.basename(name), pattern):
            out.append((name, None))
    return out


def _open_rows(archive: str, member: str | None, skip: int):
    if member is None:
        handle = open(archive, encoding="utf-8", newline="")
        text = handle
    else:
        handle = zipfile.ZipFile(archive)
        text = io.TextIOWrapper(handle.open(member), encoding="utf-8", newline="")
    for _ in range(skip):
        text.readline()
    return handle, csv.reader(text)


class ZipMember(InputPartition):
    def __init__(self, archive: str, member: str):
        super().__init__((archive, member))
        self.archive = archive
        self.member = member


class ZippedCsvReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.pattern = options.get("member", "*.csv")
        self.skip = int(options.get("skip", 0))
        self.header = options.get("header", "true").lower() == "true"
        self.width = len(schema.fields)

    def partitions(self):
        return [ZipMember(a, m) for a, m in _members(self.path, self.pattern)]

    def read(self, partition):
        zf, rows = _open_rows(partition.archive, partition.member, self.skip)
        try:
            if self.header:
                next(rows, None)
            for row in rows:
                cells = [c if c != "" else None for c in row[:self.width]]
                yield tuple(cells + [None] * (self.width - len(cells)))
        finally:
            zf.close()


class ZippedCsvDataSource(DataSource):
    """All-text CSV rows from members of zip archives."""

    @classmethod
    def name(cls):
        return "zipped_csv"

    def schema(self):
        archive, member = _members(self.options["path"], self.options.get("member", "*.csv"))[0]
        zf, rows = _open_rows(archive, member, int(self.options.get("skip", 0)))
        try:
            names = next(rows)
        finally:
            zf.close()
        return ", ".join(f"`{n}` string" for n in names)

    def reader(self, schema):
        return ZippedCsvReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ZippedCsvDataSource)
