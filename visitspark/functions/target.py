"""Revenue on the log scale and back.

Models train on ``ln(1 + revenue)``; predictions are clipped at zero before
mapping back with ``e^p - 1``.  The clip uses CASE rather than ``greatest``,
which would turn a null prediction into 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_at_zero(p: str | Column) -> Column:
    c = _col(p)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def log_revenue(revenue: str | Column) -> Column:
    """``ln(1 + r)``."""
    return F.log1p(_col(revenue))


def revenue_from_log(p: str | Column) -> Column:
    """``e^max(p, 0) - 1``; null stays null."""
    return F.expm1(clip_at_zero(p))


def visitor_score(revenue_predictions: str | Column) -> Column:
    """Aggregate: ``ln(1 + sum of revenue predictions)`` for one visitor."""
    return F.log1p(F.coalesce(F.sum(_col(revenue_predictions)), F.lit(0.0)))
