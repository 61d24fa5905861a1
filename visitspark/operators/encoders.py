"""Fitted category encoders: rare-value collapsing, integer codes, token sentences,
embedding averages and min-max scaling.

Fitting is an aggregate over all rows whose result is a dictionary (values
with counts, codes or vectors).  Dictionaries are applied by hash joins,
broadcast only when their counted size is under a fixed bound, so the session
rows are looked up in place without a shuffle; larger dictionaries use a
shuffle join where adaptive execution splits hot values.  Value lists for
rare-value collapsing stay inline, where Spark turns them into a hash set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.operators.numbering import BROADCAST_BYTES, attach, fits_broadcast, ordered_index, sorted_index
from visitspark.session import materialize

# Value lists up to this many entries are inlined as an IN list (a hash set once optimised).
INLINE_LIMIT = 20_000
# A dictionary part up to this many rows is broadcast to every executor for an in-place hash lookup.
DICTIONARY_BROADCAST_ROWS = 500_000


def rare_value_dictionary(score_rows: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """(column, value) pairs seen in more than ``limit`` rows of the fit population.

    One unpivot and one aggregate for all columns; at most rows/limit values
    per column can qualify, which bounds the dictionary.
    """
    long = score_rows.select(*[F.col(c).cast("string") for c in columns]) \
        .unpivot([], columns, "column", "value")
    return (long.where(F.col("value").isNotNull()).groupBy("column", "value").count()
            .where(F.col("count") > limit).select("column", "value"))


def collapse_rare(rows: DataFrame, columns: list[str], kept: DataFrame, other: str = "other") -> DataFrame:
    """Replace values outside the kept dictionary (null included) by ``other``."""
    n = kept.count()
    if n <= INLINE_LIMIT:
        by_col: dict[str, list[str]] = {c: [] for c in columns}
        for r in kept.collect():
            by_col[r["column"]].append(r["value"])
        out = []
        for c in rows.columns:
            if c in by_col:
                values = by_col[c]
                cond = F.col(c).isin(values) if values else F.lit(False)
                out.append(F.when(cond, F.col(c)).otherwise(F.lit(other)).alias(c))
            else:
                out.append(F.col(c))
        return rows.select(*out)
    result = rows
    for c in columns:
        mine = kept.where(F.col("column") == c).select(F.col("value").alias(c), F.lit(True).alias("_keep"))
        result = (result.join(mine, c, "left")
                  .withColumn(c, F.when(F.col("_keep"), F.col(c)).otherwise(F.lit(other))).drop("_keep"))
    return result.select(*rows.columns)


def value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, train_rows, score_rows) for every value of the columns, null included."""
    long = rows.select("is_train", *[F.col(c).cast("string") for c in columns]).unpivot(["is_train"], columns, "column", "value")
    return long.groupBy("column", "value").agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("score_rows"))


def collapse_report(counts: DataFrame, limit: int, other: str = "other") -> DataFrame:
    """Per column of ``value_counts``: how many values with at most ``limit`` score rows become ``other``, and how many
    distinct values the train rows have afterwards."""
    collapsed = F.col("value").isNull() | (F.col("score_rows") <= limit)
    is_other = collapsed | (F.col("value") == other)
    in_train = F.col("train_rows") > 0
    return counts.groupBy("column").agg(
        F.count_if(collapsed & (F.col("value") != other)).alias("values_collapsed"),
        (F.count_if(in_train & ~is_other) + F.max((in_train & is_other).cast("int"))).alias("train_values_left"))


def first_appearance_codes(rows: DataFrame, column: str, order: list[Column],
                           time_col: str, bucket_seconds: int = 86400) -> DataFrame:
    """Dictionary (value, code): codes 0.. by each value's first row in ``order``.

    ``order`` starts with ``time_col``; the first-row key is found with one
    min-aggregate per value, and numbering is bucketed by that first time.
    """
    first = rows.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.min(F.struct(*order)).alias("_first"))
    bucket = F.floor(F.col("_first").getField(time_col) / F.lit(bucket_seconds))
    return ordered_index(first, bucket, [F.col("_first"), F.col(column)], "code").drop("_first")


def sorted_codes(values: DataFrame, column: str) -> DataFrame:
    """Dictionary (value, code): distinct values coded 0.. in binary (code point) order."""
    return sorted_index(values.select(column).distinct(), [column], "code")


def apply_codes(rows: DataFrame, column: str, dictionary: DataFrame, name: str,
                missing: int | None = None) -> DataFrame:
    """Attach ``dictionary``'s code for ``column`` as ``name`` (``missing`` when unmatched)."""
    # Written once, so sizing and joining it do not recompute the fit over all rows.
    d = materialize(dictionary.select(F.col(column).alias("_value"), F.col("code").alias(name)), "codes")
    joined = attach(rows.withColumn("_value", F.col(column)), d, ["_value"]).drop("_value")
    if missing is not None:
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(missing).cast("long")))
    return joined


def token_sentence(columns: list[str], unknown: str = "unknow") -> Column:
    """One ``'<column> <value>'`` token per column; null values as ``'<column> unknow'``."""
    return F.array(*[F.concat(F.lit(c + " "), F.coalesce(F.col(c).cast("string"), F.lit(unknown)))
                     for c in columns])


def mean_known_vectors(rows: DataFrame, tokens: str, vectors: DataFrame, dims: int,
                       key: list[str], prefix: str = "e_") -> DataFrame:
    """Mean vector of each row's tokens found in ``vectors`` (token, vector); zeros if none.

    Tokens are exploded (rows without tokens kept), looked up by a hash join
    (the vocabulary is broadcast when its counted size allows) and averaged per
    row key; map-side partial aggregation folds each row's tokens before the
    shuffle, since they sit next to each other.  ``key`` must identify a row.
    """
    vocab = vectors.select("token", "vector")
    side = F.broadcast(vocab) if fits_broadcast(vocab, DICTIONARY_BROADCAST_ROWS) else vocab
    exploded = rows.select(*key, F.explode_outer(F.col(tokens)).alias("token"))
    joined = exploded.join(side, "token", "left")
    means = joined.groupBy(*key).agg(*[F.avg(F.col("vector")[i]).alias(f"{prefix}{i}") for i in range(dims)])
    return means.select(*key, *[F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)).alias(f"{prefix}{i}")
                                for i in range(dims)])


def minmax_bounds(train_rows: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column over the fit rows (one aggregate)."""
    row = train_rows.agg(*[x for c in columns for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def minmax_scale(rows: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """``(v - lo) / (hi - lo)``, 0 for a constant column; nulls stay null."""
    out = []
    for c in rows.columns:
        if c in bounds:
            lo, hi = bounds[c]
            v = F.col(c).cast("double")
            if lo is None or hi is None or hi == lo:
                out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((v - F.lit(float(lo))) / F.lit(float(hi) - float(lo))).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def category_dictionary(rows: DataFrame, columns: list[str], missing: str = "nan") -> DataFrame:
    """(column, value, code) for many text columns at once: codes 0.. in sorted order per column.

    One unpivot, one distinct and one numbering by ranges for all columns; codes
    restart at 0 for each column by subtracting the column's first index.
    """
    long = rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias(c) for c in columns]) \
        .unpivot([], columns, "column", "value").distinct()
    numbered = sorted_index(long, ["column", "value"], "_i")
    first = numbered.groupBy("column").agg(F.min("_i").alias("_first"))
    # One row per encoded column: its size is the length of ``columns``.
    return numbered.join(F.broadcast(first), "column").select(
        "column", "value", (F.col("_i") - F.col("_first")).alias("code"))


def encode_categories(rows: DataFrame, columns: list[str], dictionary: DataFrame, missing: str = "nan",
                      suffix: str = "") -> DataFrame:
    """Replace text columns by their double codes from ``dictionary``; unknown values get -1.

    The dictionary is written once and sized per column in one aggregate.  Each
    column's part is joined by value: broadcast when it has at most
    ``DICTIONARY_BROADCAST_ROWS`` rows and ``BROADCAST_BYTES`` estimated bytes
    (all such lookups run in the rows' own stage), otherwise a shuffle join,
    where adaptive execution splits hot values.
    """
    stored = materialize(dictionary.select("column", "value", "code"), "category-dictionary")
    sizes = {r["column"]: (r["n"], r["b"]) for r in stored.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + 24).alias("b")).collect()}
    result = rows
    for c in columns:
        part = stored.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("code").alias("_c"))
        n, size = sizes.get(c, (0, 0))
        side = F.broadcast(part) if n <= DICTIONARY_BROADCAST_ROWS and size <= BROADCAST_BYTES else part
        result = (result.withColumn("_v", F.coalesce(F.col(c).cast("string"), F.lit(missing)))
                  .join(side, "_v", "left")
                  .withColumn(c + suffix, F.coalesce(F.col("_c").cast("double"), F.lit(-1.0)))
                  .drop("_v", "_c"))
    return result
