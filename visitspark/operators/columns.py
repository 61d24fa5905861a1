"""Column-level decisions over whole tables: types, constant columns, feature roles.

Each decision is one aggregate over all rows that returns a handful of numbers
per column (counts, minima, maxima); only those small results reach the
driver, which then builds a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, IntegerType, FloatType

from visitspark.functions.parse import NUMBER_TEXT

BOOLEAN_TEXT = ["true", "false"]


def numeric_value(text: str | Column) -> Column:
    """Number or JSON boolean text as a double (true 1, false 0); else null."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.when(c == "true", F.lit(1.0)).when(c == "false", F.lit(0.0))
            .when(c.rlike(NUMBER_TEXT), c.try_cast("double")))


def promote_numeric(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Per text column: ``double`` if every non-null value is a number or boolean, else ``string``.

    All-null columns become double.  One aggregate counts failing values for
    all columns at once.
    """
    fails = [F.count(F.when(F.col(c).isNotNull() & numeric_value(c).isNull(), F.lit(1))).alias(c)
             for c in columns]
    row = df.agg(*fails).first()
    return {c: ("double" if row[c] == 0 else "string") for c in columns}


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast promoted columns to double in one projection; others stay as they are."""
    return df.select(*[numeric_value(c).alias(c) if types.get(c) == "double" else F.col(c)
                       for c in df.columns])


def differences(df: DataFrame, columns: list[str]) -> list[Column]:
    """Per column an aggregate: true if the exact text of any row differs from that of the first row.

    Nulls are equal to each other only.  Unlike ``min`` and ``max`` of texts, which Spark copies for every
    row and can't keep in a hash aggregate, this holds one boolean per column.
    """
    texts = [F.col(c).cast("string") for c in columns]
    # As bytes, so that text that isn't valid UTF-8 comes back as it was.
    first = df.select(*[t.cast("binary") for t in texts]).first() or [None] * len(texts)
    return [F.bool_or(~t.eqNullSafe(F.lit(value).cast("string"))) for t, value in zip(texts, first)]


def constant_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns with exactly one distinct value, a null counting as a value of its own.

    One pass compares all rows with the first one; without rows every column is constant.
    """
    if not columns:
        return []
    differs = df.agg(*differences(df, columns)).first()
    return [c for c, d in zip(columns, differs) if not d]


def uninformative_columns(df: DataFrame, numeric: list[str], text: list[str],
                          always: list[str] = (), split: str = "is_train") -> list[str]:
    """Columns without variation inside any one split.

    Numeric columns compare with null read as 0; text columns treat null as a
    value.  ``always`` columns are listed regardless (nested objects).  Each
    split is a pass of its own: in a union of tables it reads only its table.
    """
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]
    listed = set(always)
    for (value,) in df.select(split).distinct().collect():
        rows = df.where(F.col(split).eqNullSafe(F.lit(value)))
        found = rows.agg(F.count(F.lit(1)), *[F.struct(F.min(v), F.max(v)) for v in numbers], *differences(rows, text)).first()
        listed.update(c for c, (low, high) in zip(numeric, found[1:]) if low == high)
        listed.update(c for c, differs in zip(text, found[1 + len(numeric):]) if not differs)
    order = list(numeric) + list(text) + list(always)
    return [c for c in dict.fromkeys(order) if c in listed]


# Columns never used as model features: identifiers, raw times, the target.
EXCLUDED_FEATURES = ["date", "sessionId", "visitId", "visitStartTime", "index", "vis_date",
                     "nb_sessions", "max_visits", "fullVisitorId", "is_train",
                     "totals_transactionRevenue"]


def feature_roles(df: DataFrame, excluded: list[str] = EXCLUDED_FEATURES) -> list[tuple[str, str]]:
    """(column, kind) for model features: ``numeric`` for number columns, ``category`` for text."""
    numeric_types = (DoubleType, LongType, IntegerType, FloatType)
    out = []
    for field in df.schema.fields:
        if field.name in excluded:
            continue
        kind = "numeric" if isinstance(field.dataType, numeric_types) else "category"
        out.append((field.name, kind))
    return out


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Seeded Bernoulli sample: each row kept with probability ``fraction``.

    The decision hashes the seed and all the row's columns; include the row's
    file position among them so repeated rows are decided independently.  Reruns
    keep the same rows.
    """
    from visitspark.operators.numbering import seeded_uniform
    cols = [F.col(c) for c in df.columns]
    return df.where(seeded_uniform(*cols, seed=seed) < F.lit(fraction))


def make_finite(df: DataFrame, columns: list[str], fill: float = 0.0, big: float = 99999.0) -> DataFrame:
    """Null and NaN become ``fill``; +/-infinity become +/-``big``; one projection."""
    out = []
    for c in df.columns:
        if c in columns:
            v = F.col(c).cast("double")
            out.append(F.when(v.isNull() | F.isnan(v), F.lit(fill))
                       .when(v == float("inf"), F.lit(big))
                       .when(v == float("-inf"), F.lit(-big))
                       .otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def split_labeled(df: DataFrame, label: str = "target") -> DataFrame:
    """Adds ``is_train``: the row has a label; the two parts together are the whole table."""
    return df.withColumn("is_train", F.col(label).isNotNull())
