"""Roll sessions and session predictions up to visitors.

All roll-ups are single ``groupBy`` aggregations with map-side partial
aggregation, so a heavy visitor is combined within each input task before the
shuffle.  Ordered slot filling first ranks rows with the split-bucket ranking
of ``windows.rank_within_group`` and keeps at most ``width`` rows per visitor,
so no visitor's full session list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.functions.target import visitor_score
from visitspark.operators.windows import exact_median, rank_within_group
from visitspark.session import materialize

VISITOR = "fullVisitorId"
SPLIT_VISITOR = ["is_train", VISITOR]


def visitor_revenue(sessions: DataFrame, visitor: str = VISITOR, revenue: str = "revenue") -> DataFrame:
    """Total revenue per visitor (absent revenue counts 0) and ``ln(1 + total)``."""
    return (sessions.groupBy(visitor)
            .agg(F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
            .withColumn("log_revenue", F.log1p("revenue")))


def visitor_rollup(sessions: DataFrame, features: list[str], keys: list[str] = SPLIT_VISITOR,
                   with_sum: bool = True, with_std: bool = True, more: tuple[Column, ...] = ()) -> DataFrame:
    """Per key: mean, ``_sum`` and sample ``_std`` (null below two values) of each feature, then the aggregates ``more``."""
    aggs: list[Column] = []
    for f in features:
        value = F.col(f).cast("double")
        aggs.append(F.avg(value).alias(f))
        if with_sum:
            aggs.append(F.sum(value).alias(f"{f}_sum"))
        if with_std:
            aggs.append(F.stddev_samp(value).alias(f"{f}_std"))
    return sessions.groupBy(*keys).agg(*aggs, *more)


def longest_visitor(predictions: DataFrame, keys: list[str] = SPLIT_VISITOR,
                    where: Column | None = None) -> int:
    """Most rows of any visitor (optionally among rows matching ``where``)."""
    rows = predictions if where is None else predictions.where(where)
    top = rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def slot_width(predictions: DataFrame, cap: int = 12, keys: list[str] = SPLIT_VISITOR) -> int:
    """``min(cap, most rows of any train visitor)``: the number of prediction slots."""
    return min(cap, longest_visitor(predictions, keys, F.col("is_train")))


def prediction_slots(predictions: DataFrame, width: int, value: str = "q",
                     keys: list[str] = SPLIT_VISITOR, time_col: str = "visitStartTime",
                     tiebreak: tuple[str, ...] = ("row_id",), prefix: str = "pred_") -> DataFrame:
    """Spread each visitor's predictions over ``width`` columns in time order.

    ``pred_i`` is the value of the visitor's (i+1)-th row; missing slots are
    null and rows beyond ``width`` are left out.
    """
    ranked = rank_within_group(predictions, keys, time_col, [F.col(t) for t in tiebreak],
                               name="_slot", max_rank=width)
    slots = [F.max(F.when(F.col("_slot") == i + 1, F.col(value))).alias(f"{prefix}{i}")
             for i in range(width)]
    # Every visitor keeps its first row, so the ranked rows cover all visitors.
    return ranked.groupBy(*keys).agg(*slots)


def prediction_summary(predictions: DataFrame, value: str = "q", width: int = 12,
                       keys: list[str] = SPLIT_VISITOR) -> DataFrame:
    """Log mean, log median, sum of logs, log of sum, row count and empty slots.

    The median comes from ``windows.exact_median``, which never gathers a
    visitor's values in one task.
    """
    q = F.col(value)
    sums = (predictions.groupBy(*keys).agg(
        F.log1p(F.avg(q)).alias("t_mean"),
        F.sum(F.log1p(q)).alias("t_sum_log"),
        F.log1p(F.sum(q)).alias("t_sum_act"),
        F.count(F.lit(1)).alias("n_sessions"))
        .withColumn("t_nb_sess", F.greatest(F.lit(width) - F.col("n_sessions"), F.lit(0)).cast("long")))
    median = exact_median(predictions, keys, value, "_median")
    return sums.join(median, keys, "left").select(
        *keys, "t_mean", F.log1p("_median").alias("t_median"), "t_sum_log", "t_sum_act", "n_sessions", "t_nb_sess")


def visitor_log_revenue(predictions: DataFrame, revenue_pred: str = "q",
                        keys: list[str] = SPLIT_VISITOR, name: str = "score") -> DataFrame:
    """One score per visitor: ``ln(1 + sum of clipped revenue-scale predictions)``."""
    return predictions.groupBy(*keys).agg(visitor_score(revenue_pred).alias(name))


def average_folds(fold_predictions: DataFrame, key: list[str] | str = "row_id",
                  prediction: str = "prediction") -> DataFrame:
    """Mean over folds of each row's log prediction, each clipped at zero first."""
    keys = [key] if isinstance(key, str) else key
    p = F.col(prediction)
    return fold_predictions.groupBy(*keys).agg(
        F.avg(F.when(p < 0, F.lit(0.0)).otherwise(p)).alias(prediction))


def pad_slots(df: DataFrame, width: int, cap: int, prefix: str = "pred_") -> DataFrame:
    """Add null slot columns ``width..cap-1`` so the schema does not depend on the data."""
    return df.select("*", *[F.lit(None).cast("double").alias(f"{prefix}{i}") for i in range(width, cap)])


def visitor_table(sessions: DataFrame, predictions: DataFrame, features: list[str], width: int,
                  cap: int | None = None, keys: list[str] = SPLIT_VISITOR, label: str | None = "label",
                  value: str = "q", written: bool = False) -> DataFrame:
    """The level-2 visitor table: feature roll-ups, prediction slots and summaries, label.

    ``sessions`` holds keys, the session features and (train rows) ``label``
    per row; ``predictions`` holds keys, ``visitStartTime``, ``row_id`` and the
    revenue-scale prediction ``value``.  All parts are aggregates on the same
    keys, joined once each.  With a label, rows without a key are left out.

    Slots, sums and the median each read the predictions, some twice, so these
    are written first, unless they are ``written`` already.
    """
    cap = cap or width
    if label:
        target = F.when(F.col("is_train"), F.log1p(F.coalesce(F.sum(label), F.lit(0.0)))).alias("target")
        roll = visitor_rollup(sessions.dropna(subset=keys), features, keys, more=(target,))
    else:
        roll = visitor_rollup(sessions, features, keys)
    if not written:
        predictions = materialize(predictions.select(*keys, "visitStartTime", "row_id", value), "visitor-predictions")
    slots = pad_slots(prediction_slots(predictions, width, value, keys), width, cap)
    summary = prediction_summary(predictions, value, cap, keys)
    return roll.join(slots, keys, "left").join(summary, keys, "left")
