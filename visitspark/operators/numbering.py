"""Distributed consecutive numbering without a global window.

Numbering rows 0..n-1 in a total order usually means one task holding all
rows.  Here the order is first split into buckets that are monotone in the
order (a time bucket, a text prefix, a hash bucket), rows are numbered within
their bucket, and each bucket's offset comes from a per-bucket count table
(one row per bucket, so its window is tiny).  Every step is partitioned, and
the result is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitspark.session import materialize

BROADCAST_ROWS = 2_000_000
# Upper bound on the estimated bytes of a broadcast side (every executor holds a copy).
BROADCAST_BYTES = 64 << 20


def estimated_size(table: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``table`` from one aggregate.

    Text and binary values count their byte length, arrays 8 bytes per element,
    other values 8 bytes, plus 16 bytes per row.
    """
    parts = [F.lit(16)]
    for name, kind in table.dtypes:
        col = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif kind.startswith("array"):
            parts.append(F.greatest(F.size(col), F.lit(0)) * 8)
        else:
            parts.append(F.lit(8))
    width = parts[0]
    for p in parts[1:]:
        width = width + p
    row = table.agg(F.count(F.lit(1)).alias("n"), F.sum(width.cast("long")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(table: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``table`` is small enough, by counted rows and estimated bytes, to broadcast."""
    rows, size = estimated_size(table)
    return rows <= max_rows and size <= max_bytes


def ordered_index(df: DataFrame, bucket: Column, order: list[Column], name: str = "index") -> DataFrame:
    """Add a 0-based position in the order ``(bucket, *order)``.

    ``bucket`` must be monotone in ``order`` for the numbering to follow
    ``order`` alone; for a merely deterministic, balanced numbering any bucket
    works.  ``order`` must break all ties.
    """
    data = df.withColumn("_nb", bucket)
    counts = data.groupBy("_nb").agg(F.count(F.lit(1)).alias("_nc"))
    before = Window.orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    # Written once: sizing it and joining it then read the small table, not the input again.
    offsets = materialize(counts.select("_nb", F.coalesce(F.sum("_nc").over(before), F.lit(0)).alias("_no")),
                          "bucket-offsets")
    local = Window.partitionBy("_nb").orderBy(*order)
    numbered = data.withColumn("_nr", F.row_number().over(local))
    # One row per bucket: broadcast once its size is counted, else a shuffle join.
    side = F.broadcast(offsets) if fits_broadcast(offsets) else offsets
    return (numbered.join(side, "_nb")
            .withColumn(name, (F.col("_no") + F.col("_nr") - 1).cast("long"))
            .drop("_nb", "_no", "_nr"))


def sorted_index(df: DataFrame, order: list[str], name: str = "index") -> DataFrame:
    """Add a 0-based position in the order of the columns ``order``, which must break all ties.

    Spark samples the rows to find ranges of about equal size, so values that share a long prefix are still
    numbered by several tasks.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # Written once, so that the ranges are the same for the counts and the numbers.
    ranged = materialize(ranged, "ranges")
    return ordered_index(ranged, F.col("_range"), [F.col(c) for c in order], name).drop("_range")


def hash_bucket(*cols: Column, seed: int = 0, buckets: int = 1024) -> Column:
    """A seeded hash bucket in ``[0, buckets)``; the number of buckets bounds the offset table."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets))


def seeded_uniform(*cols: Column, seed: int = 0) -> Column:
    """A seeded pseudo-random number in ``[0, 1)`` fixed by the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / float(1 << 30)


def attach(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
           broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table to rows, broadcasting it only when its size is checked small.

    The size check counts rows and estimates bytes; larger tables use a shuffle
    join, where adaptive execution splits hot keys.
    """
    side = F.broadcast(table) if fits_broadcast(table, broadcast_rows) else table
    return rows.join(side, keys, how)
