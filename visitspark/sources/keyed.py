"""A keyed table stored as versioned Parquet folders, merged by key.

Each merge writes a new version folder: rows of the current version whose
key is not in the update, plus the update's rows.  Readers always take the
newest complete version (a version counts once its ``_SUCCESS`` marker is
written), so an interrupted merge leaves the previous version in place and a
rerun of the same merge produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root``, listed through the Hadoop file system
    that serves the path (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith("v") and name[1:].isdigit()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(int(name[1:]))
    return sorted(out)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(_version_path(root, versions[-1]))


def merge(spark: SparkSession, root: str, update: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``update``'s keys (``update`` must hold one row per key)."""
    current = latest(spark, root)
    merged = update if current is None else current.join(update.select(*keys), keys, "left_anti") \
        .unionByName(update.select(*current.columns))
    versions = _versions(spark, root)
    target = _version_path(root, versions[-1] + 1 if versions else 1)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def last_per_key(rows: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per key holding the values of its row with the largest ``order``.

    ``max_by`` is an aggregate with partial aggregation, so a key repeated in
    a large share of rows is reduced within each task before the shuffle.
    """
    packed = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
