"""Fold assignment for cross-validation.

``group_kfold`` numbers the distinct group keys (visitors) in a seeded hash
order with the bucketed numbering of ``numbering.ordered_index`` and deals
them round-robin into k folds, so fold sizes in groups differ by at most one
whatever the groups' row counts, and no group spans folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.operators.numbering import hash_bucket, ordered_index


def numbering_buckets(keys: DataFrame, floor: int = 1024) -> int:
    """Hash buckets for numbering keys: four per configured shuffle partition, at least ``floor``.

    Each bucket is numbered by one task, so a cluster sized for more data (more
    shuffle partitions) numbers its keys in proportionally more tasks.
    """
    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(floor, 4 * partitions)


def balanced_folds(keys: DataFrame, key: str, k: int = 5, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """(key, fold) with folds 1..k of sizes differing by at most one; ``keys`` must be distinct."""
    buckets = buckets or numbering_buckets(keys)
    h = F.xxhash64(F.lit(seed), F.col(key))
    numbered = ordered_index(keys.select(key), hash_bucket(F.col(key), seed=seed, buckets=buckets),
                             [h, F.col(key)], "_i")
    return numbered.select(key, (F.pmod(F.col("_i"), F.lit(k)) + 1).cast("int").alias("fold"))


def group_kfold(rows: DataFrame, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold per distinct group key of ``rows``."""
    return balanced_folds(rows.select(group).distinct(), group, k, seed)


def shuffled_kfold(rows: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded, unstratified fold per row key (keys unique)."""
    return balanced_folds(rows.select(key), key, k, seed)


def last_digit_fold(visitor: str | Column, k: int = 5) -> Column:
    """``1 + (last digit of the id mod k)``: a fixed, shuffle-free visitor fold."""
    c = F.col(visitor) if isinstance(visitor, str) else visitor
    return (F.pmod(F.substring(c, -1, 1).try_cast("int"), F.lit(k)) + 1).cast("int")
