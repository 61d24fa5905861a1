"""Flat session tables as compressed CSV with a header, round-trip exact.

Nulls are written as a NUL character and empty text as ``""``, so null and
empty text stay distinct; quotes are doubled, cells may hold commas and line
breaks (read back with multi-line parsing), and leading or trailing spaces are
kept.  Reading always uses a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARKER = "\u0000"

WRITE_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "emptyValue": '""',
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "compression": "gzip"}
READ_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "emptyValue": "",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True,
                "mode": "FAILFAST"}


def write_flat_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_flat_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read gzip or plain CSV written by ``write_flat_csv``.

    Gzip files do not split, so each file is one task; large exports should be
    written as many files (one per task), which this writer does.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_by_split(df: DataFrame, root: str, split: str = "is_train") -> dict[bool, str]:
    """One folder per split (``train`` and ``score``), the split column left out of the files."""
    paths = {True: f"{root.rstrip('/')}/train", False: f"{root.rstrip('/')}/score"}
    for value, path in paths.items():
        write_flat_csv(df.where(df[split] == value).drop(split), path)
    return paths
