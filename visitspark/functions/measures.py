"""Numeric measures of a session row taken from its ``totals`` cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.functions.json_cells import leaf_number, leaf_text, parse_object


def with_totals(df: DataFrame, measures: tuple[str, ...] = ("hits", "pageviews", "transactionRevenue"),
                cell: str = "totals", keep_cell: bool = False) -> DataFrame:
    """Add the listed ``totals`` leaves as doubles (null if absent or invalid).

    ``transactionRevenue`` is added as ``revenue`` (a number) plus
    ``revenue_present`` (the key holds a value, even an unreadable one).
    """
    parsed = "_totals_v"
    out = df.select("*", parse_object(cell).alias(parsed))
    cols = []
    for m in measures:
        if m == "transactionRevenue":
            cols.append(leaf_number(parsed, m).alias("revenue"))
            cols.append(leaf_text(parsed, m).isNotNull().alias("revenue_present"))
        else:
            cols.append(leaf_number(parsed, m).alias(m))
    keep = [c for c in df.columns if keep_cell or c != cell]
    return out.select(*keep, *cols)


def zero_if_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0.0))
