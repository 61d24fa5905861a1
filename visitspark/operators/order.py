"""Ordered previews and per-group top-n selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_preview(rows: DataFrame, order: list[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a top-n per partition plus one merge of at
    most n rows per task; the position window then runs over those n rows only.
    """
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_features(importances: DataFrame, n: int = 20, group: str = "model", feature: str = "feature",
                 value: str = "importance") -> DataFrame:
    """Per group, the n features with the highest mean importance, with their per-fold rows."""
    means = importances.groupBy(group, feature).agg(F.avg(value).alias("mean_importance"))
    ranking = Window.partitionBy(group).orderBy(F.desc("mean_importance"), F.asc(feature))
    top = means.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= n)
    return importances.join(top, [group, feature])
